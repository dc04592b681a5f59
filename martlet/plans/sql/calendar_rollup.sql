SELECT CASE grouping(year, quarter, month, date) WHEN 15 THEN 'all' WHEN 7 THEN 'year'
         WHEN 3 THEN 'quarter' WHEN 1 THEN 'month' ELSE 'day' END AS level,
       year, quarter, month, date, CAST(sum(subtotal) AS DECIMAL(38,4)) AS subtotal, CAST(sum(subtotal) + coalesce(sum(tax_amount), 0) + coalesce(sum(freight), 0) AS DECIMAL(38,4)) AS total_sales,
       count(*) AS order_count, count(DISTINCT order_id) AS distinct_orders,
       count(DISTINCT customer_id) AS distinct_customers
FROM (SELECT *, CAST(year(order_date) AS INTEGER) AS year, CAST(quarter(order_date) AS INTEGER) AS quarter,
             CAST(month(order_date) AS INTEGER) AS month, order_date AS date FROM order_totals)
GROUP BY ROLLUP (year, quarter, month, date)
