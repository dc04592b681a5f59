SELECT f.territory_id, any_value(t.name) AS territory_name,
       count(DISTINCT f.customer_id) AS distinct_customers
FROM fact_sales f LEFT JOIN sales_territory t ON t.territory_id = f.territory_id GROUP BY f.territory_id
