WITH g AS (SELECT e.gender, CAST(sum(subtotal) + coalesce(sum(tax_amount), 0) + coalesce(sum(freight), 0) AS DECIMAL(38,4)) AS total_sales, count(*) AS order_count
  FROM order_totals o LEFT JOIN dim_employee e ON e.employee_id = o.employee_id GROUP BY e.gender)
SELECT gender, total_sales, order_count,
       (SELECT CAST(sum(total_sales) AS DECIMAL(38,4)) FROM g WHERE gender = 'M') AS sales_by_male_staff,
       (SELECT CAST(sum(total_sales) AS DECIMAL(38,4)) FROM g WHERE gender = 'F') AS sales_by_female_staff
FROM g
