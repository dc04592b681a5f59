SELECT l.location_id, l.address, l.city, l.postal_code, l.store_name, l.state_id,
       s.state_name, s.country_code, c.country_name, s.territory_id
FROM locations_with_store l LEFT JOIN dim_state s ON s.state_id = l.state_id
LEFT JOIN dim_country c ON c.country_code = s.country_code
