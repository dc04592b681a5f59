SELECT 'dim_country' AS table_name, (SELECT count(*) FROM dim_country) AS rows_written, CAST(0 AS BIGINT) AS rows_rejected
UNION ALL
SELECT 'dim_territory' AS table_name, (SELECT count(*) FROM dim_territory) AS rows_written, CAST(0 AS BIGINT) AS rows_rejected
UNION ALL
SELECT 'dim_state' AS table_name, (SELECT count(*) FROM dim_state) AS rows_written, CAST(0 AS BIGINT) AS rows_rejected
UNION ALL
SELECT 'dim_location' AS table_name, (SELECT count(*) FROM dim_location) AS rows_written, CAST(0 AS BIGINT) AS rows_rejected
UNION ALL
SELECT 'dim_customer' AS table_name, (SELECT count(*) FROM dim_customer) AS rows_written, CAST(0 AS BIGINT) AS rows_rejected
UNION ALL
SELECT 'dim_employee' AS table_name, (SELECT count(*) FROM dim_employee) AS rows_written, CAST(0 AS BIGINT) AS rows_rejected
UNION ALL
SELECT 'dim_store' AS table_name, (SELECT count(*) FROM dim_store) AS rows_written, CAST((SELECT count(*) FROM store_candidates WHERE store_id <> 0 AND (location_id IS NULL OR employee_id IS NULL)) AS BIGINT) AS rows_rejected
UNION ALL
SELECT 'dim_category' AS table_name, (SELECT count(*) FROM dim_category) AS rows_written, CAST(0 AS BIGINT) AS rows_rejected
UNION ALL
SELECT 'dim_subcategory' AS table_name, (SELECT count(*) FROM dim_subcategory) AS rows_written, CAST(0 AS BIGINT) AS rows_rejected
UNION ALL
SELECT 'dim_product' AS table_name, (SELECT count(*) FROM dim_product) AS rows_written, CAST(0 AS BIGINT) AS rows_rejected
UNION ALL
SELECT 'dim_date' AS table_name, (SELECT count(*) FROM dim_date) AS rows_written, CAST(0 AS BIGINT) AS rows_rejected
UNION ALL
SELECT 'dim_order_charges' AS table_name, (SELECT count(*) FROM dim_order_charges) AS rows_written, CAST(0 AS BIGINT) AS rows_rejected
UNION ALL
SELECT 'fact_sales' AS table_name, (SELECT count(*) FROM fact_sales) AS rows_written, CAST((SELECT count(*) FROM fact_candidates WHERE reason IS NOT NULL) AS BIGINT) AS rows_rejected
