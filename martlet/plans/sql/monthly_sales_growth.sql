WITH m AS (SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
             CAST(sum(subtotal) + coalesce(sum(tax_amount), 0) + coalesce(sum(freight), 0) AS DECIMAL(38,4)) AS month_sales FROM order_totals GROUP BY 1, 2)
SELECT a.year, a.month, a.month_sales, b.month_sales AS previous_sales,
       CASE WHEN b.month_sales <> 0 THEN CAST(a.month_sales - b.month_sales AS DOUBLE) / CAST(b.month_sales AS DOUBLE) END AS growth
FROM m a LEFT JOIN m b ON b.year * 12 + b.month = a.year * 12 + a.month - 1
