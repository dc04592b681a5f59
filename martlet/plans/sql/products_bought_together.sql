WITH b AS (SELECT DISTINCT order_id, product_id FROM fact_sales),
n AS (SELECT product_id, count(*) AS orders FROM b GROUP BY product_id)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together,
       any_value(nx.orders) AS orders_a, any_value(ny.orders) AS orders_b,
       CAST(count(*) AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b)
         / (CAST(any_value(nx.orders) AS DOUBLE) * any_value(ny.orders)) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN n nx ON nx.product_id = x.product_id JOIN n ny ON ny.product_id = y.product_id
GROUP BY x.product_id, y.product_id
