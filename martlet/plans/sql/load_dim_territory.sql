SELECT * FROM dim_territory
