SELECT f.product_id, any_value(p.product_name) AS product_name,
       CAST(sum(f.quantity) AS BIGINT) AS quantity, count(*) AS line_count,
       CAST(sum(CAST(f.quantity * f.unit_price AS DECIMAL(19,4))) AS DECIMAL(38,4)) AS revenue
FROM fact_sales f LEFT JOIN dim_product p ON p.product_id = f.product_id GROUP BY f.product_id
