SELECT o.territory_id, any_value(t.name) AS territory_name, count(*) AS order_count, CAST(sum(subtotal) + coalesce(sum(tax_amount), 0) + coalesce(sum(freight), 0) AS DECIMAL(38,4)) AS total_sales
FROM order_totals o LEFT JOIN sales_territory t ON t.territory_id = o.territory_id
WHERE o.territory_id IN (1, 6, 10) GROUP BY o.territory_id
