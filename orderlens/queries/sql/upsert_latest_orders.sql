WITH winners AS MATERIALIZED ({{latest_messages}})
SELECT 'raw_orders' AS origin, row_id AS origin_id, {{value_columns}} FROM ({{kept}}) ANTI JOIN winners USING (order_id)
UNION ALL
SELECT 'order_feed', feed_id, {{value_columns}} FROM winners
