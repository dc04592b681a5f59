WITH s AS (SELECT location_id, string_agg(DISTINCT store_name, ' | ' ORDER BY store_name) AS store_names FROM dim_store GROUP BY location_id)
SELECT s.store_names, count(*) AS order_count,
       CAST(sum(subtotal) + coalesce(sum(tax_amount), 0) + coalesce(sum(freight), 0) AS DECIMAL(38,4)) AS total_sales
FROM order_totals o LEFT JOIN s ON s.location_id = o.location_id GROUP BY s.store_names
