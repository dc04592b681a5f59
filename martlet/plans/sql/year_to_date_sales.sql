SELECT year, month, month_sales,
       CAST(sum(month_sales) OVER (PARTITION BY year ORDER BY month) AS DECIMAL(38,4)) AS ytd_sales
FROM (SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
             CAST(sum(subtotal) + coalesce(sum(tax_amount), 0) + coalesce(sum(freight), 0) AS DECIMAL(38,4)) AS month_sales FROM order_totals GROUP BY 1, 2)
