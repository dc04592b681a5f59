SELECT order_id, line_id, reason FROM fact_candidates WHERE reason IS NOT NULL
