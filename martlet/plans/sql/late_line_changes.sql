WITH v AS (SELECT line_id, count(DISTINCT modified_date) AS versions FROM order_detail GROUP BY line_id)
SELECT l.line_id, l.order_id, h.order_date, l.modified_date,
       CAST(floor(date_diff('second', h.order_date, l.modified_date) / 86400) AS INTEGER) AS days_late,
       CAST(v.versions AS INTEGER) AS versions
FROM latest_lines l JOIN latest_headers h ON h.order_id = l.order_id JOIN v ON v.line_id = l.line_id
WHERE l.modified_date > h.order_date + INTERVAL 30 DAY
