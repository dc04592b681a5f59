SELECT l.city, count(*) AS order_count, CAST(sum(subtotal) + coalesce(sum(tax_amount), 0) + coalesce(sum(freight), 0) AS DECIMAL(38,4)) AS total_sales
FROM order_totals o LEFT JOIN dim_location l ON l.location_id = o.location_id GROUP BY l.city
