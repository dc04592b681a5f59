WITH c AS (SELECT customer_id, date_trunc('month', min(order_date)) AS cohort_month FROM order_totals GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT CAST(c.cohort_month AS DATE) AS cohort_month,
       CAST(date_diff('month', c.cohort_month, date_trunc('month', o.order_date)) AS INTEGER) AS months_since,
       any_value(s.cohort_size) AS cohort_size, count(DISTINCT o.customer_id) AS active_customers,
       CAST(count(DISTINCT o.customer_id) AS DOUBLE) / any_value(s.cohort_size) AS retention,
       CAST(sum(subtotal) + coalesce(sum(tax_amount), 0) + coalesce(sum(freight), 0) AS DECIMAL(38,4)) AS total_sales
FROM order_totals o JOIN c ON c.customer_id = o.customer_id JOIN s ON s.cohort_month = c.cohort_month
GROUP BY 1, 2
