SELECT * FROM dim_store
