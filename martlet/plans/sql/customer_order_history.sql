SELECT customer_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       count(*) AS order_count, CAST(sum(subtotal) + coalesce(sum(tax_amount), 0) + coalesce(sum(freight), 0) AS DECIMAL(38,4)) AS total_sales FROM order_totals GROUP BY customer_id
