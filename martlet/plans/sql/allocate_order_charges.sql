WITH l AS (
  SELECT f.line_id, f.order_id, f.product_id, CAST(f.quantity * f.unit_price AS DECIMAL(19,4)) AS line_total,
         CAST(greatest(f.quantity * f.unit_price, 0) * 10000 AS HUGEINT) AS own,
         CAST(c.tax_amount * 10000 AS HUGEINT) AS tax, CAST(c.freight * 10000 AS HUGEINT) AS freight
  FROM fact_sales f LEFT JOIN dim_order_charges c ON c.order_id = f.order_id),
w AS (SELECT *, CASE WHEN sum(own) OVER (PARTITION BY order_id) > 0 THEN own ELSE 1 END AS weight FROM l),
t AS (SELECT *, CAST(sum(weight) OVER (PARTITION BY order_id) AS HUGEINT) AS weights FROM w),
r AS (SELECT *, tax * weight % weights AS tax_lost, freight * weight % weights AS freight_lost FROM t),
s AS (SELECT *, (tax * weight - tax_lost) // weights AS tax_whole,
             (freight * weight - freight_lost) // weights AS freight_whole FROM r),
e AS (
  SELECT *, tax_whole + CASE WHEN row_number() OVER (PARTITION BY order_id ORDER BY tax_lost DESC, line_id)
                <= tax - sum(tax_whole) OVER (PARTITION BY order_id) THEN 1 ELSE 0 END AS tax_units,
         freight_whole + CASE WHEN row_number() OVER (PARTITION BY order_id ORDER BY freight_lost DESC, line_id)
                <= freight - sum(freight_whole) OVER (PARTITION BY order_id) THEN 1 ELSE 0 END AS freight_units
  FROM s),
m AS (SELECT *, CAST(CAST(tax_units AS DECIMAL(30,0)) * 0.0001 AS DECIMAL(19,4)) AS tax_share,
             CAST(CAST(freight_units AS DECIMAL(30,0)) * 0.0001 AS DECIMAL(19,4)) AS freight_share FROM e)
SELECT line_id, order_id, product_id, line_total, tax_share, freight_share,
       CAST(line_total + coalesce(tax_share, 0) + coalesce(freight_share, 0) AS DECIMAL(38,4)) AS total_sales FROM m
