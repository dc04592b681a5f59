SELECT s.category_id, any_value(c.category_name) AS category_name,
       CAST(sum(p.list_price) AS DECIMAL(38,4)) AS catalog_list_price,
       CAST(sum(p.standard_cost) AS DECIMAL(38,4)) AS catalog_standard_cost, count(*) AS product_count
FROM dim_product p LEFT JOIN dim_subcategory s ON s.subcategory_id = p.subcategory_id
LEFT JOIN dim_category c ON c.category_id = s.category_id GROUP BY s.category_id
