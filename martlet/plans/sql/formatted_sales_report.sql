SELECT year, territory_group, total_sales,
       format('{:,.2f}', round(total_sales, 2)) AS total_sales_text
FROM (SELECT CAST(year(o.order_date) AS INTEGER) AS year, t.territory_group, CAST(sum(subtotal) + coalesce(sum(tax_amount), 0) + coalesce(sum(freight), 0) AS DECIMAL(38,4)) AS total_sales
      FROM order_totals o LEFT JOIN sales_territory t ON t.territory_id = o.territory_id
      GROUP BY 1, 2)
