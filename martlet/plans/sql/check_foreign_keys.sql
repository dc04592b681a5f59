SELECT 'load_dim_territory' AS child_table, 'country_code' AS child_column, CAST(country_code AS VARCHAR) AS key_value, count(*) AS row_count FROM dim_territory WHERE country_code IS NOT NULL AND country_code NOT IN (SELECT country_code FROM dim_country WHERE country_code IS NOT NULL) GROUP BY country_code
UNION ALL
SELECT 'load_dim_state' AS child_table, 'country_code' AS child_column, CAST(country_code AS VARCHAR) AS key_value, count(*) AS row_count FROM dim_state WHERE country_code IS NOT NULL AND country_code NOT IN (SELECT country_code FROM dim_country WHERE country_code IS NOT NULL) GROUP BY country_code
UNION ALL
SELECT 'load_dim_state' AS child_table, 'territory_id' AS child_column, CAST(territory_id AS VARCHAR) AS key_value, count(*) AS row_count FROM dim_state WHERE territory_id IS NOT NULL AND territory_id NOT IN (SELECT territory_id FROM dim_territory WHERE territory_id IS NOT NULL) GROUP BY territory_id
UNION ALL
SELECT 'load_dim_location' AS child_table, 'state_id' AS child_column, CAST(state_id AS VARCHAR) AS key_value, count(*) AS row_count FROM dim_location WHERE state_id IS NOT NULL AND state_id NOT IN (SELECT state_id FROM dim_state WHERE state_id IS NOT NULL) GROUP BY state_id
UNION ALL
SELECT 'load_dim_customer' AS child_table, 'location_id' AS child_column, CAST(location_id AS VARCHAR) AS key_value, count(*) AS row_count FROM dim_customer WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM dim_location WHERE location_id IS NOT NULL) GROUP BY location_id
UNION ALL
SELECT 'load_dim_store' AS child_table, 'location_id' AS child_column, CAST(location_id AS VARCHAR) AS key_value, count(*) AS row_count FROM dim_store WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM dim_location WHERE location_id IS NOT NULL) GROUP BY location_id
UNION ALL
SELECT 'load_dim_store' AS child_table, 'employee_id' AS child_column, CAST(employee_id AS VARCHAR) AS key_value, count(*) AS row_count FROM dim_store WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM dim_employee WHERE employee_id IS NOT NULL) GROUP BY employee_id
UNION ALL
SELECT 'load_dim_subcategory' AS child_table, 'category_id' AS child_column, CAST(category_id AS VARCHAR) AS key_value, count(*) AS row_count FROM dim_subcategory WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM dim_category WHERE category_id IS NOT NULL) GROUP BY category_id
UNION ALL
SELECT 'load_dim_product' AS child_table, 'subcategory_id' AS child_column, CAST(subcategory_id AS VARCHAR) AS key_value, count(*) AS row_count FROM dim_product WHERE subcategory_id IS NOT NULL AND subcategory_id NOT IN (SELECT subcategory_id FROM dim_subcategory WHERE subcategory_id IS NOT NULL) GROUP BY subcategory_id
UNION ALL
SELECT 'load_fact_sales' AS child_table, 'customer_id' AS child_column, CAST(customer_id AS VARCHAR) AS key_value, count(*) AS row_count FROM fact_sales WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL) GROUP BY customer_id
UNION ALL
SELECT 'load_fact_sales' AS child_table, 'employee_id' AS child_column, CAST(employee_id AS VARCHAR) AS key_value, count(*) AS row_count FROM fact_sales WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM dim_employee WHERE employee_id IS NOT NULL) GROUP BY employee_id
UNION ALL
SELECT 'load_fact_sales' AS child_table, 'order_date' AS child_column, CAST(order_date AS VARCHAR) AS key_value, count(*) AS row_count FROM fact_sales WHERE order_date IS NOT NULL AND order_date NOT IN (SELECT date FROM dim_date WHERE date IS NOT NULL) GROUP BY order_date
UNION ALL
SELECT 'load_fact_sales' AS child_table, 'territory_id' AS child_column, CAST(territory_id AS VARCHAR) AS key_value, count(*) AS row_count FROM fact_sales WHERE territory_id IS NOT NULL AND territory_id NOT IN (SELECT territory_id FROM dim_territory WHERE territory_id IS NOT NULL) GROUP BY territory_id
UNION ALL
SELECT 'load_fact_sales' AS child_table, 'location_id' AS child_column, CAST(location_id AS VARCHAR) AS key_value, count(*) AS row_count FROM fact_sales WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM dim_location WHERE location_id IS NOT NULL) GROUP BY location_id
UNION ALL
SELECT 'load_fact_sales' AS child_table, 'order_id' AS child_column, CAST(order_id AS VARCHAR) AS key_value, count(*) AS row_count FROM fact_sales WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM dim_order_charges WHERE order_id IS NOT NULL) GROUP BY order_id
UNION ALL
SELECT 'load_fact_sales' AS child_table, 'product_id' AS child_column, CAST(product_id AS VARCHAR) AS key_value, count(*) AS row_count FROM fact_sales WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL) GROUP BY product_id
UNION ALL
SELECT 'order_totals' AS child_table, 'customer_id' AS child_column, CAST(customer_id AS VARCHAR) AS key_value, count(*) AS row_count FROM order_totals WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL) GROUP BY customer_id
UNION ALL
SELECT 'order_totals' AS child_table, 'employee_id' AS child_column, CAST(employee_id AS VARCHAR) AS key_value, count(*) AS row_count FROM order_totals WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM dim_employee WHERE employee_id IS NOT NULL) GROUP BY employee_id
UNION ALL
SELECT 'order_totals' AS child_table, 'order_date' AS child_column, CAST(order_date AS VARCHAR) AS key_value, count(*) AS row_count FROM order_totals WHERE order_date IS NOT NULL AND order_date NOT IN (SELECT date FROM dim_date WHERE date IS NOT NULL) GROUP BY order_date
UNION ALL
SELECT 'order_totals' AS child_table, 'territory_id' AS child_column, CAST(territory_id AS VARCHAR) AS key_value, count(*) AS row_count FROM order_totals WHERE territory_id IS NOT NULL AND territory_id NOT IN (SELECT territory_id FROM dim_territory WHERE territory_id IS NOT NULL) GROUP BY territory_id
UNION ALL
SELECT 'order_totals' AS child_table, 'location_id' AS child_column, CAST(location_id AS VARCHAR) AS key_value, count(*) AS row_count FROM order_totals WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM dim_location WHERE location_id IS NOT NULL) GROUP BY location_id
