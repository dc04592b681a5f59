SELECT * FROM dim_location
