SELECT e.employee_id, e.full_name, coalesce(s.order_count, 0) AS order_count, s.total_sales
FROM employee_members e LEFT JOIN (SELECT employee_id, count(*) AS order_count, CAST(sum(subtotal) + coalesce(sum(tax_amount), 0) + coalesce(sum(freight), 0) AS DECIMAL(38,4)) AS total_sales
  FROM order_totals GROUP BY employee_id) s ON s.employee_id = e.employee_id
WHERE e.employee_id <> 0
