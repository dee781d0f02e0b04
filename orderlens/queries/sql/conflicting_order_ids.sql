SELECT order_id, count(*) AS row_count, count(*) FILTER (copies = 1) AS lone_rows
FROM ({{audited}})
WHERE conflicting_duplicate_order_id
GROUP BY order_id
