SELECT
    order_id,
    count(*) FILTER (origin = 'raw_orders') AS history_rows,
    count(*) FILTER (origin = 'order_feed') AS feed_rows,
    count(*) FILTER (kept) AS version_count
FROM ({{history_and_feed}})
WHERE conflicting_duplicate_order_id
GROUP BY order_id
HAVING feed_rows > 0
