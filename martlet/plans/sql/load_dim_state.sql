SELECT * FROM dim_state
