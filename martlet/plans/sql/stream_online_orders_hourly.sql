SELECT date_trunc('hour', order_date) AS window_start, count(DISTINCT order_id) AS online_orders
FROM latest_headers WHERE online_order_flag GROUP BY 1
