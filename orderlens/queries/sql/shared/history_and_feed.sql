-- The audit of the order history followed by all messages.
WITH received AS (
    SELECT 'raw_orders' AS origin, row_id AS origin_id, * EXCLUDE (row_id) FROM raw_orders
    UNION ALL BY NAME
    SELECT DISTINCT 'order_feed' AS origin, feed_id AS origin_id, * FROM order_feed
), source AS (
    SELECT *, row_number() OVER (ORDER BY origin DESC, origin_id) AS row_id, NULL AS also_compared FROM received
), settings AS ({{default_settings}})
FROM ({{audited_rows}})
