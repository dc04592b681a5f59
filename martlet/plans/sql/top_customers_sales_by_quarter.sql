WITH top AS (
  SELECT customer_id FROM (SELECT customer_id, CAST(sum(subtotal) + coalesce(sum(tax_amount), 0) + coalesce(sum(freight), 0) AS DECIMAL(38,4)) AS total_sales FROM order_totals GROUP BY customer_id)
  ORDER BY total_sales DESC, customer_id LIMIT 10)
SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(quarter(order_date) AS INTEGER) AS quarter, CAST(sum(subtotal) + coalesce(sum(tax_amount), 0) + coalesce(sum(freight), 0) AS DECIMAL(38,4)) AS total_sales,
       CASE WHEN count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM top)) > 0 THEN
         CAST(sum(subtotal) FILTER (WHERE customer_id IN (SELECT customer_id FROM top))
         + coalesce(sum(tax_amount) FILTER (WHERE customer_id IN (SELECT customer_id FROM top)), 0)
         + coalesce(sum(freight) FILTER (WHERE customer_id IN (SELECT customer_id FROM top)), 0) AS DECIMAL(38,4)) END
         AS top_customers_sales
FROM order_totals GROUP BY 1, 2
