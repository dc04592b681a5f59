WITH o AS (
  SELECT CAST(year(x.order_date) AS INTEGER) AS y, t.territory_group AS g,
         sum(x.subtotal) AS s, sum(x.tax_amount) AS tx, sum(x.freight) AS fr
  FROM order_totals x LEFT JOIN dim_territory t ON t.territory_id = x.territory_id GROUP BY 1, 2),
m AS (
  SELECT CAST(year(x.order_date) AS INTEGER) AS y, t.territory_group AS g,
         sum(x.subtotal) AS s, sum(x.tax_amount) AS tx, sum(x.freight) AS fr
  FROM order_totals x LEFT JOIN dim_territory t ON t.territory_id = x.territory_id
  JOIN dim_employee e ON e.employee_id = x.employee_id WHERE e.gender = 'M' GROUP BY 1, 2),
l AS (
  SELECT CAST(year(x.order_date) AS INTEGER) AS y, t.territory_group AS g,
         count(DISTINCT x.order_id) AS n, sum(x.list_amount) AS la, sum(x.cost_amount) AS ca
  FROM sales_with_cost x LEFT JOIN dim_territory t ON t.territory_id = x.territory_id GROUP BY 1, 2),
k AS (SELECT y, g FROM o UNION SELECT y, g FROM l)
SELECT k.y AS date__year, k.g AS territory__territory_group,
       CAST(o.s + coalesce(o.tx, 0) + coalesce(o.fr, 0) AS DECIMAL(38,4)) AS total_sales,
       l.n AS number_of_sales,
       CAST(l.la - l.ca AS DECIMAL(38,4)) AS product_profit,
       CAST(m.s + coalesce(m.tx, 0) + coalesce(m.fr, 0) AS DECIMAL(38,4)) AS sales_by_male_staff
FROM k
LEFT JOIN o ON o.y IS NOT DISTINCT FROM k.y AND o.g IS NOT DISTINCT FROM k.g
LEFT JOIN l ON l.y IS NOT DISTINCT FROM k.y AND l.g IS NOT DISTINCT FROM k.g
LEFT JOIN m ON m.y IS NOT DISTINCT FROM k.y AND m.g IS NOT DISTINCT FROM k.g
