SELECT f.product_id, any_value(p.product_name) AS product_name,
       count(DISTINCT f.order_id) AS distinct_orders
FROM fact_sales f LEFT JOIN dim_product p ON p.product_id = f.product_id GROUP BY f.product_id
