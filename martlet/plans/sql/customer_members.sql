SELECT * FROM customer_members
