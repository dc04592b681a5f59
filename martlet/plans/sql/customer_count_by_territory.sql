SELECT s.territory_id, any_value(t.territory_name) AS territory_name, count(*) AS customer_count
FROM dim_customer c LEFT JOIN dim_location l ON l.location_id = c.location_id
LEFT JOIN dim_state s ON s.state_id = l.state_id
LEFT JOIN dim_territory t ON t.territory_id = s.territory_id GROUP BY s.territory_id
