SELECT * FROM dim_product UNION ALL
SELECT DISTINCT d.product_id, NULL, NULL, NULL, NULL FROM order_detail d
WHERE d.product_id NOT IN (SELECT product_id FROM dim_product)
