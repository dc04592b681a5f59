SELECT t.territory_group, CAST(year(o.order_date) AS INTEGER) AS year, e.gender,
       CAST(grouping(t.territory_group, year(o.order_date), e.gender) AS INTEGER) AS grouping_id,
       CAST(sum(subtotal) + coalesce(sum(tax_amount), 0) + coalesce(sum(freight), 0) AS DECIMAL(38,4)) AS total_sales, count(*) AS order_count
FROM order_totals o LEFT JOIN sales_territory t ON t.territory_id = o.territory_id
LEFT JOIN dim_employee e ON e.employee_id = o.employee_id
GROUP BY CUBE (t.territory_group, year(o.order_date), e.gender)
