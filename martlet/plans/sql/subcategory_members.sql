SELECT s.subcategory_id, s.subcategory_name, s.category_id, c.category_name
FROM dim_subcategory s LEFT JOIN dim_category c ON c.category_id = s.category_id
