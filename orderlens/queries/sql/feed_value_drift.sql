WITH sides AS MATERIALIZED (
    SELECT NULL AS sender, {{value_columns}} FROM ({{kept}})
    UNION ALL
    SELECT coalesce(source_system, 'Unknown'), {{value_columns}} FROM ({{messages}})
), cells AS (
    SELECT
        sender, true AS is_text,
        unnest(['segment', 'region', 'category', 'sub_category', 'ship_mode', 'payment_status', 'order_status'])
            AS column_name,
        unnest([segment, region, category, sub_category, ship_mode, payment_status, order_status]) AS word
    FROM sides
    UNION ALL BY NAME
    SELECT
        sender, false AS is_text,
        unnest(['quantity', 'unit_price', 'cleaned_discount', 'calculated_sales', 'profit_margin',
                'shipping_delay_days']) AS column_name,
        unnest([quantity, unit_price, cleaned_discount, calculated_sales, profit_margin, shipping_delay_days]) AS amount
    FROM sides
), counts AS (
    SELECT
        source_system, column_name, is_text, word, amount,
        count(*) FILTER (sender IS NULL AND (word IS NOT NULL OR isfinite(amount))) AS old,
        count(*) FILTER (sender = source_system AND (word IS NOT NULL OR isfinite(amount))) AS new
    FROM cells, (SELECT DISTINCT sender AS source_system FROM sides WHERE sender IS NOT NULL)
    GROUP BY ALL
), shares AS (
    SELECT
        *,
        sum(old) OVER whole AS history_count,
        sum(new) OVER whole AS feed_count,
        abs(old * feed_count - new * history_count) AS gap,
        abs(sum(old) OVER so_far * feed_count - sum(new) OVER so_far * history_count) AS gap_so_far
    FROM counts
    WINDOW whole AS (PARTITION BY source_system, column_name), so_far AS (whole ORDER BY amount)
)
SELECT
    source_system, column_name, history_count::BIGINT AS history_count, feed_count::BIGINT AS feed_count,
    if(is_text, sum(gap) / 2, max(gap_so_far)) / nullif(history_count * feed_count, 0) AS distance
FROM shares
GROUP BY source_system, column_name, is_text, history_count, feed_count
