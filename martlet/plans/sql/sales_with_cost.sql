SELECT * FROM sales_with_cost
