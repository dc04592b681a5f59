SELECT line_id, order_id, CAST(quantity * unit_price AS DECIMAL(19,4)) AS line_total FROM fact_sales
