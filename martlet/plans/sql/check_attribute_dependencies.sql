SELECT 'location_store' AS rule, CAST(location_id AS VARCHAR) AS member, count(*) AS value_count
FROM (SELECT DISTINCT location_id, store_name FROM locations_with_store) GROUP BY location_id HAVING count(*) > 1
