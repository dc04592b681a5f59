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
