SELECT order_id, customer_id, employee_id, order_date, territory_id, location_id FROM order_totals
