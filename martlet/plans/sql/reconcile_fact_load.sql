WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY line_id, modified_date) AS copy,
         max(modified_date) OVER (PARTITION BY line_id) AS latest
  FROM order_detail)
SELECT CAST(year(h.order_date) AS INTEGER) AS order_year,
       CASE WHEN copy > 1 THEN 'repeated' WHEN v.modified_date < latest THEN 'superseded'
            WHEN h.order_id IS NULL THEN 'no_order' ELSE coalesce(c.reason, 'loaded') END AS outcome,
       count(*) AS row_count, CAST(sum(v.order_qty * v.unit_price) AS DECIMAL(38,4)) AS amount
FROM v LEFT JOIN latest_headers h ON h.order_id = v.order_id LEFT JOIN fact_candidates c ON c.line_id = v.line_id
GROUP BY 1, 2
