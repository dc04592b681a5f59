SELECT product_id, name, min(product_id) OVER (PARTITION BY name) AS resolved_id FROM product
