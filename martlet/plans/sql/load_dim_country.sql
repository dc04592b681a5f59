SELECT * FROM dim_country
