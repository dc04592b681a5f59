SELECT f.line_id, f.order_id, c.full_name AS customer_full_name, e.full_name AS employee_full_name,
       CAST(year(f.order_date) AS INTEGER) AS order_year, CAST(month(f.order_date) AS INTEGER) AS order_month,
       t.territory_name, l.city AS ship_to_city, p.product_name, p.subcategory_id, f.quantity, f.unit_price
FROM fact_sales f LEFT JOIN customer_members c ON c.customer_id = f.customer_id
LEFT JOIN employee_members e ON e.employee_id = f.employee_id
LEFT JOIN dim_territory t ON t.territory_id = f.territory_id
LEFT JOIN dim_location l ON l.location_id = f.location_id
LEFT JOIN dim_product p ON p.product_id = f.product_id
