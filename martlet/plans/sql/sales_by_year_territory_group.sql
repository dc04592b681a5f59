SELECT CAST(year(o.order_date) AS INTEGER) AS year, t.territory_group, CAST(sum(subtotal) AS DECIMAL(38,4)) AS subtotal, CAST(sum(tax_amount) AS DECIMAL(38,4)) AS tax_amount,
       CAST(sum(freight) AS DECIMAL(38,4)) AS freight, count(*) AS order_count, CAST(sum(subtotal) + coalesce(sum(tax_amount), 0) + coalesce(sum(freight), 0) AS DECIMAL(38,4)) AS total_sales
FROM order_totals o LEFT JOIN sales_territory t ON t.territory_id = o.territory_id
GROUP BY 1, 2
