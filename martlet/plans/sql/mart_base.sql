-- Reference definitions of the mart in plain SQL (DuckDB dialect), over the
-- source tables registered as views under their own names. Each reference
-- query is this list of named subqueries followed by its own SELECT.
latest_headers AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
                                 ORDER BY revision_number DESC, modified_date DESC) AS rn
    FROM order_header) WHERE rn = 1
),
latest_lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY modified_date DESC) AS rn
    FROM order_detail) WHERE rn = 1
),
fact_candidates AS (
  SELECT l.line_id, h.order_id, h.customer_id,
         coalesce(h.sales_person_id, 0) AS employee_id,
         CAST(h.order_date AS DATE) AS order_date, h.territory_id,
         h.ship_to_address_id AS location_id, l.product_id,
         l.order_qty AS quantity, l.unit_price,
         CASE
           WHEN l.line_id IS NULL THEN 'no_lines'
           WHEN l.unit_price IS NULL THEN 'null_unit_price'
           WHEN l.product_id NOT IN (SELECT product_id FROM product) THEN 'unknown_product'
           WHEN CAST(h.order_date AS DATE) NOT BETWEEN DATE '2005-01-01' AND DATE '2024-12-31'
             THEN 'date_out_of_calendar'
           WHEN coalesce(h.sales_person_id, 0) <> 0
                AND h.sales_person_id NOT IN (SELECT entity_id FROM person WHERE person_type = 'SP')
             THEN 'unknown_employee'
           WHEN h.customer_id NOT IN (SELECT customer_id FROM sales_customer) THEN 'unknown_customer'
           WHEN h.ship_to_address_id NOT IN (SELECT address_id FROM address) THEN 'unknown_location'
           WHEN h.territory_id NOT IN (SELECT territory_id FROM sales_territory) THEN 'unknown_territory'
         END AS reason
  FROM latest_headers h LEFT JOIN latest_lines l ON l.order_id = h.order_id
),
fact_sales AS (
  SELECT line_id, order_id, customer_id, employee_id, order_date, territory_id, location_id,
         product_id, quantity, unit_price
  FROM fact_candidates WHERE reason IS NULL
),
dim_order_charges AS (SELECT order_id, tax_amount, freight FROM latest_headers),
dim_country AS (
  SELECT country_code, name AS country_name FROM country_region WHERE country_code <> 'NAN'
  UNION ALL SELECT 'NAN', NULL
),
dim_territory AS (
  SELECT territory_id, name AS territory_name, territory_group, country_code
  FROM sales_territory WHERE territory_id <> 0
  UNION ALL SELECT 0, NULL, NULL, 'NAN'
),
dim_state AS (
  SELECT state_id, name AS state_name, country_code, territory_id
  FROM state_province WHERE state_id <> 0
  UNION ALL SELECT 0, NULL, 'NAN', 0
),
dim_location AS (
  SELECT address_id AS location_id, line1 || ' ' || coalesce(line2, '') AS address, city,
         postal_code, state_id
  FROM address WHERE address_id <> 0
  UNION ALL SELECT 0, NULL, NULL, NULL, 0
),
max_address AS (
  SELECT entity_id, max(address_id) AS location_id FROM entity_address GROUP BY entity_id
),
dim_customer AS (
  SELECT c.customer_id, p.first_name, p.last_name, coalesce(a.location_id, 0) AS location_id
  FROM sales_customer c
  LEFT JOIN person p ON p.entity_id = c.person_id
  LEFT JOIN max_address a ON a.entity_id = c.person_id
),
dim_employee AS (
  SELECT entity_id AS employee_id, national_id, first_name, last_name, gender, hire_date
  FROM person WHERE person_type = 'SP' AND entity_id <> 0
  UNION ALL SELECT 0, NULL, NULL, NULL, NULL, NULL
),
store_candidates AS (
  SELECT s.entity_id AS store_id, s.name AS store_name, a.location_id,
         s.sales_person_id AS employee_id
  FROM store s LEFT JOIN max_address a ON a.entity_id = s.entity_id
),
dim_store AS (
  SELECT * FROM store_candidates
  WHERE location_id IS NOT NULL AND employee_id IS NOT NULL AND store_id <> 0
  UNION ALL SELECT 0, NULL, 0, 0
),
dim_category AS (
  SELECT category_id, arg_max(category_name, subcategory_id) AS category_name
  FROM product_subcategory WHERE category_id <> 0 GROUP BY category_id
  UNION ALL SELECT 0, NULL
),
dim_subcategory AS (
  SELECT subcategory_id, name AS subcategory_name, category_id
  FROM product_subcategory WHERE subcategory_id <> 0
  UNION ALL SELECT 0, NULL, 0
),
dim_product AS (
  SELECT product_id, name AS product_name, list_price, standard_cost,
         coalesce(subcategory_id, 0) AS subcategory_id
  FROM product
),
dim_date AS (
  SELECT CAST(d AS DATE) AS date FROM generate_series(DATE '2005-01-01', DATE '2024-12-31',
                                                      INTERVAL 1 DAY) t(d)
),
order_totals AS (
  SELECT f.order_id, f.customer_id, f.employee_id, f.order_date, f.territory_id, f.location_id,
         CAST(sum(CAST(f.quantity * f.unit_price AS DECIMAL(19,4))) AS DECIMAL(38,4)) AS subtotal,
         any_value(c.tax_amount) AS tax_amount, any_value(c.freight) AS freight
  FROM fact_sales f LEFT JOIN dim_order_charges c ON c.order_id = f.order_id
  GROUP BY f.order_id, f.customer_id, f.employee_id, f.order_date, f.territory_id, f.location_id
),
sales_with_cost AS (
  SELECT f.*, p.list_price, p.standard_cost,
         CAST(f.quantity * p.list_price AS DECIMAL(19,4)) AS list_amount,
         CAST(f.quantity * p.standard_cost AS DECIMAL(19,4)) AS cost_amount
  FROM fact_sales f LEFT JOIN product p ON p.product_id = f.product_id
),
customer_members AS (
  SELECT customer_id,
         first_name || ' ' || last_name || ' - ' || CAST(customer_id AS VARCHAR) AS full_name,
         first_name, last_name, location_id
  FROM dim_customer
),
employee_members AS (
  SELECT employee_id, gender, hire_date,
         first_name || ' ' || last_name || ' - ' || CAST(employee_id AS VARCHAR) AS full_name,
         national_id, first_name, last_name
  FROM dim_employee
),
locations_with_store AS (
  SELECT l.location_id, l.address, l.city, l.postal_code, l.state_id, s.store_name
  FROM dim_location l LEFT JOIN dim_store s ON s.location_id = l.location_id
),
calendar_full AS (
SELECT date, CAST(day(date) AS INTEGER) AS day,
  CASE WHEN day(date) BETWEEN 10 AND 19 THEN 'th' WHEN day(date) % 10 = 1 THEN 'st' WHEN day(date) % 10 = 2 THEN 'nd'
       WHEN day(date) % 10 = 3 THEN 'rd' ELSE 'th' END AS day_suffix,
  dayname(date) AS day_name, CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week,
  CAST(floor((dayofyear(date) + dayofweek(date_trunc('year', date)) + 1 - 2) / 7) + 1 AS INTEGER) AS week,
  CAST(weekofyear(date) AS INTEGER) AS iso_week, monthname(date) AS month_name, CAST(month(date) AS INTEGER) AS month,
  CAST(quarter(date) AS INTEGER) AS quarter,
  min(date) OVER (PARTITION BY year(date), quarter(date)) AS quarter_start,
  max(date) OVER (PARTITION BY year(date), quarter(date)) AS quarter_end,
  CAST(year(date) AS INTEGER) AS year, strftime(date, '%Y-%m-%d') AS date_text
FROM dim_date
)
