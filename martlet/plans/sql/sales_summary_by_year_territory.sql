SELECT CAST(year(order_date) AS INTEGER) AS year, territory_id,
       CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(CAST(quantity * unit_price AS DECIMAL(19,4))) AS DECIMAL(38,4)) AS line_amount,
       CAST(sum(list_amount) AS DECIMAL(38,4)) AS list_amount,
       CAST(sum(cost_amount) AS DECIMAL(38,4)) AS cost_amount,
       count(*) AS line_count, count(DISTINCT order_id) AS distinct_orders,
       count(DISTINCT customer_id) AS distinct_customers
FROM sales_with_cost GROUP BY 1, 2
