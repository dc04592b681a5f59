WITH months AS (
  SELECT date_trunc('month', modified_date) AS m FROM order_header
  UNION SELECT date_trunc('month', modified_date) FROM order_detail
),
h AS (
  SELECT m, order_id, order_date, customer_id, sales_person_id, ship_to_address_id, territory_id, tax_amount, freight
  FROM months JOIN order_header ON modified_date < m + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m, order_id ORDER BY revision_number DESC, modified_date DESC) = 1
),
l AS (
  SELECT m, order_id, order_qty, unit_price, product_id
  FROM months JOIN order_detail ON modified_date < m + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY m, line_id ORDER BY modified_date DESC) = 1
),
o AS (
  SELECT h.m, h.order_id, year(any_value(h.order_date)) AS order_year, any_value(tax_amount) AS tax_amount,
         any_value(freight) AS freight, sum(CAST(order_qty * unit_price AS DECIMAL(19,4))) AS subtotal
  FROM h JOIN l ON l.m = h.m AND l.order_id = h.order_id
  WHERE unit_price IS NOT NULL AND product_id IN (SELECT product_id FROM product)
    AND CAST(order_date AS DATE) BETWEEN DATE '2005-01-01' AND DATE '2024-12-31'
    AND (coalesce(sales_person_id, 0) = 0
         OR sales_person_id IN (SELECT entity_id FROM person WHERE person_type = 'SP'))
    AND customer_id IN (SELECT customer_id FROM sales_customer)
    AND ship_to_address_id IN (SELECT address_id FROM address)
    AND territory_id IN (SELECT territory_id FROM sales_territory)
  GROUP BY h.m, h.order_id
),
s AS (
  SELECT order_year, m, count(*) AS order_count,
         sum(subtotal) + coalesce(sum(tax_amount), 0) + coalesce(sum(freight), 0) AS total_sales
  FROM o GROUP BY order_year, m
),
ranked AS (SELECT m, lag(m) OVER (ORDER BY m) AS earlier FROM months)
SELECT CAST(s.order_year AS INTEGER) AS order_year, CAST(s.m AS DATE) AS as_of_month, s.order_count,
       CAST(s.total_sales AS DECIMAL(38,4)) AS total_sales,
       CAST(s.total_sales - e.total_sales AS DECIMAL(38,4)) AS restated
FROM s JOIN ranked r ON r.m = s.m
LEFT JOIN s e ON e.order_year = s.order_year AND e.m = r.earlier
