WITH check_primary_keys AS (
SELECT 'load_dim_country' AS table_name, CAST(country_code AS VARCHAR) AS key_value, count(*) AS row_count FROM dim_country GROUP BY country_code HAVING count(*) > 1 OR country_code IS NULL
UNION ALL
SELECT 'load_dim_territory' AS table_name, CAST(territory_id AS VARCHAR) AS key_value, count(*) AS row_count FROM dim_territory GROUP BY territory_id HAVING count(*) > 1 OR territory_id IS NULL
UNION ALL
SELECT 'load_dim_state' AS table_name, CAST(state_id AS VARCHAR) AS key_value, count(*) AS row_count FROM dim_state GROUP BY state_id HAVING count(*) > 1 OR state_id IS NULL
UNION ALL
SELECT 'load_dim_location' AS table_name, CAST(location_id AS VARCHAR) AS key_value, count(*) AS row_count FROM dim_location GROUP BY location_id HAVING count(*) > 1 OR location_id IS NULL
UNION ALL
SELECT 'load_dim_customer' AS table_name, CAST(customer_id AS VARCHAR) AS key_value, count(*) AS row_count FROM dim_customer GROUP BY customer_id HAVING count(*) > 1 OR customer_id IS NULL
UNION ALL
SELECT 'load_dim_employee' AS table_name, CAST(employee_id AS VARCHAR) AS key_value, count(*) AS row_count FROM dim_employee GROUP BY employee_id HAVING count(*) > 1 OR employee_id IS NULL
UNION ALL
SELECT 'load_dim_store' AS table_name, CAST(store_id AS VARCHAR) AS key_value, count(*) AS row_count FROM dim_store GROUP BY store_id HAVING count(*) > 1 OR store_id IS NULL
UNION ALL
SELECT 'load_dim_category' AS table_name, CAST(category_id AS VARCHAR) AS key_value, count(*) AS row_count FROM dim_category GROUP BY category_id HAVING count(*) > 1 OR category_id IS NULL
UNION ALL
SELECT 'load_dim_subcategory' AS table_name, CAST(subcategory_id AS VARCHAR) AS key_value, count(*) AS row_count FROM dim_subcategory GROUP BY subcategory_id HAVING count(*) > 1 OR subcategory_id IS NULL
UNION ALL
SELECT 'load_dim_product' AS table_name, CAST(product_id AS VARCHAR) AS key_value, count(*) AS row_count FROM dim_product GROUP BY product_id HAVING count(*) > 1 OR product_id IS NULL
UNION ALL
SELECT 'build_calendar' AS table_name, CAST(date AS VARCHAR) AS key_value, count(*) AS row_count FROM dim_date GROUP BY date HAVING count(*) > 1 OR date IS NULL
UNION ALL
SELECT 'load_dim_order_charges' AS table_name, CAST(order_id AS VARCHAR) AS key_value, count(*) AS row_count FROM dim_order_charges GROUP BY order_id HAVING count(*) > 1 OR order_id IS NULL
UNION ALL
SELECT 'load_fact_sales' AS table_name, CAST(line_id AS VARCHAR) AS key_value, count(*) AS row_count FROM fact_sales GROUP BY line_id HAVING count(*) > 1 OR line_id IS NULL
UNION ALL
SELECT 'locations_with_store', CAST(location_id AS VARCHAR), count(*) FROM locations_with_store GROUP BY location_id HAVING count(*) > 1 OR location_id IS NULL
UNION ALL
SELECT 'order_totals', CAST(order_id AS VARCHAR), count(*) FROM order_totals GROUP BY order_id HAVING count(*) > 1 OR order_id IS NULL
UNION ALL
SELECT 'sales_with_cost', CAST(line_id AS VARCHAR), count(*) FROM sales_with_cost GROUP BY line_id HAVING count(*) > 1 OR line_id IS NULL
),
check_foreign_keys AS (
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
),
check_required_columns AS (
SELECT 'dim_country' AS table_name, 'country_code' AS column_name, count(*) AS null_count FROM dim_country WHERE country_code IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_territory' AS table_name, 'territory_id' AS column_name, count(*) AS null_count FROM dim_territory WHERE territory_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_territory' AS table_name, 'country_code' AS column_name, count(*) AS null_count FROM dim_territory WHERE country_code IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_state' AS table_name, 'state_id' AS column_name, count(*) AS null_count FROM dim_state WHERE state_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_state' AS table_name, 'country_code' AS column_name, count(*) AS null_count FROM dim_state WHERE country_code IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_state' AS table_name, 'territory_id' AS column_name, count(*) AS null_count FROM dim_state WHERE territory_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_location' AS table_name, 'location_id' AS column_name, count(*) AS null_count FROM dim_location WHERE location_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_location' AS table_name, 'state_id' AS column_name, count(*) AS null_count FROM dim_location WHERE state_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_customer' AS table_name, 'customer_id' AS column_name, count(*) AS null_count FROM dim_customer WHERE customer_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_employee' AS table_name, 'employee_id' AS column_name, count(*) AS null_count FROM dim_employee WHERE employee_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_store' AS table_name, 'store_id' AS column_name, count(*) AS null_count FROM dim_store WHERE store_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_store' AS table_name, 'location_id' AS column_name, count(*) AS null_count FROM dim_store WHERE location_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_store' AS table_name, 'employee_id' AS column_name, count(*) AS null_count FROM dim_store WHERE employee_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_category' AS table_name, 'category_id' AS column_name, count(*) AS null_count FROM dim_category WHERE category_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_subcategory' AS table_name, 'subcategory_id' AS column_name, count(*) AS null_count FROM dim_subcategory WHERE subcategory_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_subcategory' AS table_name, 'category_id' AS column_name, count(*) AS null_count FROM dim_subcategory WHERE category_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_product' AS table_name, 'product_id' AS column_name, count(*) AS null_count FROM dim_product WHERE product_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_product' AS table_name, 'product_name' AS column_name, count(*) AS null_count FROM dim_product WHERE product_name IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_product' AS table_name, 'list_price' AS column_name, count(*) AS null_count FROM dim_product WHERE list_price IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_product' AS table_name, 'standard_cost' AS column_name, count(*) AS null_count FROM dim_product WHERE standard_cost IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_date' AS table_name, 'date' AS column_name, count(*) AS null_count FROM calendar_full WHERE date IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_date' AS table_name, 'day' AS column_name, count(*) AS null_count FROM calendar_full WHERE day IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_date' AS table_name, 'day_suffix' AS column_name, count(*) AS null_count FROM calendar_full WHERE day_suffix IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_date' AS table_name, 'day_name' AS column_name, count(*) AS null_count FROM calendar_full WHERE day_name IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_date' AS table_name, 'day_of_week' AS column_name, count(*) AS null_count FROM calendar_full WHERE day_of_week IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_date' AS table_name, 'week' AS column_name, count(*) AS null_count FROM calendar_full WHERE week IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_date' AS table_name, 'iso_week' AS column_name, count(*) AS null_count FROM calendar_full WHERE iso_week IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_date' AS table_name, 'month_name' AS column_name, count(*) AS null_count FROM calendar_full WHERE month_name IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_date' AS table_name, 'month' AS column_name, count(*) AS null_count FROM calendar_full WHERE month IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_date' AS table_name, 'quarter' AS column_name, count(*) AS null_count FROM calendar_full WHERE quarter IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_date' AS table_name, 'quarter_start' AS column_name, count(*) AS null_count FROM calendar_full WHERE quarter_start IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_date' AS table_name, 'quarter_end' AS column_name, count(*) AS null_count FROM calendar_full WHERE quarter_end IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_date' AS table_name, 'year' AS column_name, count(*) AS null_count FROM calendar_full WHERE year IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_date' AS table_name, 'date_text' AS column_name, count(*) AS null_count FROM calendar_full WHERE date_text IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'dim_order_charges' AS table_name, 'order_id' AS column_name, count(*) AS null_count FROM dim_order_charges WHERE order_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'fact_sales' AS table_name, 'line_id' AS column_name, count(*) AS null_count FROM fact_sales WHERE line_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'fact_sales' AS table_name, 'order_id' AS column_name, count(*) AS null_count FROM fact_sales WHERE order_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'fact_sales' AS table_name, 'customer_id' AS column_name, count(*) AS null_count FROM fact_sales WHERE customer_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'fact_sales' AS table_name, 'employee_id' AS column_name, count(*) AS null_count FROM fact_sales WHERE employee_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'fact_sales' AS table_name, 'order_date' AS column_name, count(*) AS null_count FROM fact_sales WHERE order_date IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'fact_sales' AS table_name, 'territory_id' AS column_name, count(*) AS null_count FROM fact_sales WHERE territory_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'fact_sales' AS table_name, 'location_id' AS column_name, count(*) AS null_count FROM fact_sales WHERE location_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'fact_sales' AS table_name, 'product_id' AS column_name, count(*) AS null_count FROM fact_sales WHERE product_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'fact_sales' AS table_name, 'quantity' AS column_name, count(*) AS null_count FROM fact_sales WHERE quantity IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'fact_sales' AS table_name, 'unit_price' AS column_name, count(*) AS null_count FROM fact_sales WHERE unit_price IS NULL HAVING count(*) > 0
),
check_gender_values AS (
SELECT employee_id, gender FROM dim_employee WHERE gender IS NOT NULL AND gender NOT IN ('F', 'M')
),
check_text_widths AS (
SELECT 'dim_country' AS table_name, 'country_code' AS column_name, CAST(country_code AS VARCHAR) AS key_value, CAST(length(country_code) AS INTEGER) AS char_length FROM dim_country WHERE length(country_code) > 3
UNION ALL
SELECT 'dim_country' AS table_name, 'country_name' AS column_name, CAST(country_code AS VARCHAR) AS key_value, CAST(length(country_name) AS INTEGER) AS char_length FROM dim_country WHERE length(country_name) > 50
UNION ALL
SELECT 'dim_territory' AS table_name, 'territory_name' AS column_name, CAST(territory_id AS VARCHAR) AS key_value, CAST(length(territory_name) AS INTEGER) AS char_length FROM dim_territory WHERE length(territory_name) > 50
UNION ALL
SELECT 'dim_territory' AS table_name, 'territory_group' AS column_name, CAST(territory_id AS VARCHAR) AS key_value, CAST(length(territory_group) AS INTEGER) AS char_length FROM dim_territory WHERE length(territory_group) > 50
UNION ALL
SELECT 'dim_territory' AS table_name, 'country_code' AS column_name, CAST(territory_id AS VARCHAR) AS key_value, CAST(length(country_code) AS INTEGER) AS char_length FROM dim_territory WHERE length(country_code) > 3
UNION ALL
SELECT 'dim_state' AS table_name, 'state_name' AS column_name, CAST(state_id AS VARCHAR) AS key_value, CAST(length(state_name) AS INTEGER) AS char_length FROM dim_state WHERE length(state_name) > 50
UNION ALL
SELECT 'dim_state' AS table_name, 'country_code' AS column_name, CAST(state_id AS VARCHAR) AS key_value, CAST(length(country_code) AS INTEGER) AS char_length FROM dim_state WHERE length(country_code) > 3
UNION ALL
SELECT 'dim_location' AS table_name, 'address' AS column_name, CAST(location_id AS VARCHAR) AS key_value, CAST(length(address) AS INTEGER) AS char_length FROM dim_location WHERE length(address) > 60
UNION ALL
SELECT 'dim_location' AS table_name, 'city' AS column_name, CAST(location_id AS VARCHAR) AS key_value, CAST(length(city) AS INTEGER) AS char_length FROM dim_location WHERE length(city) > 30
UNION ALL
SELECT 'dim_location' AS table_name, 'postal_code' AS column_name, CAST(location_id AS VARCHAR) AS key_value, CAST(length(postal_code) AS INTEGER) AS char_length FROM dim_location WHERE length(postal_code) > 15
UNION ALL
SELECT 'dim_customer' AS table_name, 'first_name' AS column_name, CAST(customer_id AS VARCHAR) AS key_value, CAST(length(first_name) AS INTEGER) AS char_length FROM dim_customer WHERE length(first_name) > 50
UNION ALL
SELECT 'dim_customer' AS table_name, 'last_name' AS column_name, CAST(customer_id AS VARCHAR) AS key_value, CAST(length(last_name) AS INTEGER) AS char_length FROM dim_customer WHERE length(last_name) > 50
UNION ALL
SELECT 'dim_employee' AS table_name, 'national_id' AS column_name, CAST(employee_id AS VARCHAR) AS key_value, CAST(length(national_id) AS INTEGER) AS char_length FROM dim_employee WHERE length(national_id) > 15
UNION ALL
SELECT 'dim_employee' AS table_name, 'first_name' AS column_name, CAST(employee_id AS VARCHAR) AS key_value, CAST(length(first_name) AS INTEGER) AS char_length FROM dim_employee WHERE length(first_name) > 50
UNION ALL
SELECT 'dim_employee' AS table_name, 'last_name' AS column_name, CAST(employee_id AS VARCHAR) AS key_value, CAST(length(last_name) AS INTEGER) AS char_length FROM dim_employee WHERE length(last_name) > 50
UNION ALL
SELECT 'dim_employee' AS table_name, 'gender' AS column_name, CAST(employee_id AS VARCHAR) AS key_value, CAST(length(gender) AS INTEGER) AS char_length FROM dim_employee WHERE length(gender) > 1
UNION ALL
SELECT 'dim_store' AS table_name, 'store_name' AS column_name, CAST(store_id AS VARCHAR) AS key_value, CAST(length(store_name) AS INTEGER) AS char_length FROM dim_store WHERE length(store_name) > 50
UNION ALL
SELECT 'dim_category' AS table_name, 'category_name' AS column_name, CAST(category_id AS VARCHAR) AS key_value, CAST(length(category_name) AS INTEGER) AS char_length FROM dim_category WHERE length(category_name) > 50
UNION ALL
SELECT 'dim_subcategory' AS table_name, 'subcategory_name' AS column_name, CAST(subcategory_id AS VARCHAR) AS key_value, CAST(length(subcategory_name) AS INTEGER) AS char_length FROM dim_subcategory WHERE length(subcategory_name) > 50
UNION ALL
SELECT 'dim_product' AS table_name, 'product_name' AS column_name, CAST(product_id AS VARCHAR) AS key_value, CAST(length(product_name) AS INTEGER) AS char_length FROM dim_product WHERE length(product_name) > 50
UNION ALL
SELECT 'dim_date' AS table_name, 'day_suffix' AS column_name, CAST(date AS VARCHAR) AS key_value, CAST(length(day_suffix) AS INTEGER) AS char_length FROM calendar_full WHERE length(day_suffix) > 2
UNION ALL
SELECT 'dim_date' AS table_name, 'day_name' AS column_name, CAST(date AS VARCHAR) AS key_value, CAST(length(day_name) AS INTEGER) AS char_length FROM calendar_full WHERE length(day_name) > 30
UNION ALL
SELECT 'dim_date' AS table_name, 'month_name' AS column_name, CAST(date AS VARCHAR) AS key_value, CAST(length(month_name) AS INTEGER) AS char_length FROM calendar_full WHERE length(month_name) > 30
UNION ALL
SELECT 'dim_date' AS table_name, 'date_text' AS column_name, CAST(date AS VARCHAR) AS key_value, CAST(length(date_text) AS INTEGER) AS char_length FROM calendar_full WHERE length(date_text) > 10
),
check_attribute_dependencies AS (
SELECT 'location_store' AS rule, CAST(location_id AS VARCHAR) AS member, count(*) AS value_count
FROM (SELECT DISTINCT location_id, store_name FROM locations_with_store) GROUP BY location_id HAVING count(*) > 1
)
SELECT 'check_primary_keys' AS check_name, table_name, count(*) AS violations FROM check_primary_keys GROUP BY 2
UNION ALL SELECT 'check_foreign_keys', child_table, count(*) FROM check_foreign_keys GROUP BY 2
UNION ALL SELECT 'check_required_columns', table_name, count(*) FROM check_required_columns GROUP BY 2
UNION ALL SELECT 'check_gender_values', 'dim_employee', count(*) FROM check_gender_values HAVING count(*) > 0
UNION ALL SELECT 'check_text_widths', table_name, count(*) FROM check_text_widths GROUP BY 2
UNION ALL SELECT 'check_attribute_dependencies', CASE rule WHEN 'month_quarter' THEN 'dim_date' ELSE 'locations_with_store' END, count(*) FROM check_attribute_dependencies GROUP BY 2
