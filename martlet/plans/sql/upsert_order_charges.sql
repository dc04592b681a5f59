WITH target AS (SELECT DISTINCT order_id, tax_amount, freight FROM order_header WHERE revision_number = 1),
incoming AS (SELECT order_id, tax_amount, freight FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY modified_date DESC) rn
  FROM order_header WHERE revision_number = 2) WHERE rn = 1)
SELECT * FROM incoming UNION ALL SELECT * FROM target WHERE order_id NOT IN (SELECT order_id FROM incoming)
