SELECT * FROM dim_subcategory
