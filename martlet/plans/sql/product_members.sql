SELECT product_id, product_name, subcategory_id FROM dim_product
