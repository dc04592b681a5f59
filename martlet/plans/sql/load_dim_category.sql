SELECT * FROM dim_category
