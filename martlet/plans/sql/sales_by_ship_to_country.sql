SELECT s.country_code, any_value(c.country_name) AS country_name, count(*) AS order_count, CAST(sum(subtotal) + coalesce(sum(tax_amount), 0) + coalesce(sum(freight), 0) AS DECIMAL(38,4)) AS total_sales
FROM order_totals o LEFT JOIN dim_location l ON l.location_id = o.location_id
LEFT JOIN dim_state s ON s.state_id = l.state_id LEFT JOIN dim_country c ON c.country_code = s.country_code
GROUP BY s.country_code
