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
