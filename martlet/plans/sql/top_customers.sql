SELECT CAST(row_number() OVER (ORDER BY s.total_sales DESC, s.customer_id) AS INTEGER) AS rank,
       s.customer_id, c.full_name, s.total_sales
FROM (SELECT customer_id, CAST(sum(subtotal) + coalesce(sum(tax_amount), 0) + coalesce(sum(freight), 0) AS DECIMAL(38,4)) AS total_sales FROM order_totals GROUP BY customer_id) s
LEFT JOIN customer_members c ON c.customer_id = s.customer_id
ORDER BY s.total_sales DESC, s.customer_id LIMIT 10
