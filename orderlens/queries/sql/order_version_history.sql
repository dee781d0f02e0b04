WITH received AS (
    SELECT 'raw_orders' AS origin, row_id AS origin_id, NULL AS valid_from, {{value_columns}} FROM ({{kept}})
    UNION ALL
    SELECT 'order_feed', feed_id, coalesce(updated_at, received_at) AS valid_from, {{value_columns}}
    FROM ({{messages}})
    QUALIFY row_number() OVER (PARTITION BY order_id, valid_from ORDER BY feed_id DESC) = 1
), timeline AS (
    SELECT *, row({{content_columns}}) AS content, count(*) OVER (PARTITION BY order_id, valid_from) AS holding
    FROM received
    WHERE order_id <> 'ORD-0000-0000000000'
), versions AS MATERIALIZED (
    SELECT * REPLACE (make_timestamptz(epoch_us(valid_from)) AS valid_from)
    FROM timeline
    WINDOW in_time AS (PARTITION BY order_id ORDER BY timeline.valid_from NULLS FIRST)
    QUALIFY origin = 'raw_orders'
        OR lag(holding) OVER in_time IS DISTINCT FROM 1
        OR lag(content) OVER in_time IS DISTINCT FROM content
)
SELECT
    origin, origin_id, order_id, valid_from,
    (
        SELECT min(later.valid_from) FROM versions AS later
        WHERE later.order_id = own.order_id AND (own.valid_from IS NULL OR later.valid_from > own.valid_from)
    ) AS valid_to,
    * EXCLUDE (origin, origin_id, order_id, valid_from, content, holding)
FROM versions AS own
