SELECT p.subcategory_id, CAST(sum(w.quantity) AS BIGINT) AS quantity,
       CAST(sum(w.unit_price) AS DECIMAL(38,4)) AS unit_price_sum,
       CAST(sum(w.list_price) AS DECIMAL(38,4)) AS line_list_price,
       CAST(sum(w.standard_cost) AS DECIMAL(38,4)) AS line_standard_cost,
       CAST(sum(w.list_amount) AS DECIMAL(38,4)) AS list_amount,
       CAST(sum(w.cost_amount) AS DECIMAL(38,4)) AS cost_amount, count(*) AS line_count,
       CAST(sum(w.list_amount) - sum(w.cost_amount) AS DECIMAL(38,4)) AS product_profit
FROM sales_with_cost w LEFT JOIN dim_product p ON p.product_id = w.product_id GROUP BY p.subcategory_id
