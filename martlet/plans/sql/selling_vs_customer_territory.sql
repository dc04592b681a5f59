SELECT o.territory_id AS selling_territory_id, s.territory_id AS customer_territory_id,
       count(*) AS order_count, CAST(sum(subtotal) + coalesce(sum(tax_amount), 0) + coalesce(sum(freight), 0) AS DECIMAL(38,4)) AS total_sales
FROM order_totals o LEFT JOIN dim_customer c ON c.customer_id = o.customer_id
LEFT JOIN dim_location l ON l.location_id = c.location_id
LEFT JOIN dim_state s ON s.state_id = l.state_id
GROUP BY 1, 2
