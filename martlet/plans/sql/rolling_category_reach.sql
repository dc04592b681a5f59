WITH b AS (
  SELECT date_trunc('month', f.order_date) AS m, s.category_id, f.customer_id, f.order_id
  FROM fact_sales f LEFT JOIN dim_product p ON p.product_id = f.product_id
  LEFT JOIN dim_subcategory s ON s.subcategory_id = p.subcategory_id
),
lines AS (
  SELECT 'category' AS level, * FROM b UNION ALL SELECT 'all', m, NULL, customer_id, order_id FROM b
),
months AS (SELECT DISTINCT m AS month FROM b)
SELECT CAST(month AS DATE) AS month, level, category_id,
       count(DISTINCT customer_id) FILTER (WHERE m = month) AS customers_1m,
       count(DISTINCT customer_id) FILTER (WHERE m > month - INTERVAL 3 MONTH) AS customers_3m,
       count(DISTINCT customer_id) AS customers_12m,
       count(DISTINCT order_id) FILTER (WHERE m = month) AS orders_1m,
       count(DISTINCT order_id) FILTER (WHERE m > month - INTERVAL 3 MONTH) AS orders_3m,
       count(DISTINCT order_id) AS orders_12m
FROM months JOIN lines ON m <= month AND m > month - INTERVAL 12 MONTH
GROUP BY month, level, category_id
