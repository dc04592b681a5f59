SELECT * FROM dim_order_charges
