-- The numbered rows of all KPI tables except the cross-tabs, each with every measure.
WITH kept AS MATERIALIZED ({{kept}}),
keyed AS (
    SELECT *, unnest([
        {table_name: 'sales_by_region', keys: [region], applies: NOT non_completed_order},
        {table_name: 'sales_by_category', keys: [category], applies: NOT non_completed_order},
        {table_name: 'sales_by_subcategory', keys: [category, sub_category], applies: NOT non_completed_order},
        {table_name: 'profit_margin_by_segment', keys: [segment], applies: NOT non_completed_order},
        {table_name: 'sales_by_month', keys: [order_year, order_month]::VARCHAR[], applies: NOT non_completed_order},
        {table_name: 'shipping_by_mode', keys: [ship_mode], applies: NOT non_completed_order},
        {table_name: 'order_status_by_region_long', keys: [region, order_status], applies: non_completed_order},
        {table_name: 'payment_status_by_region_long', keys: [region, payment_status],
            applies: payment_status IN ('Failed', 'Pending', 'Refunded')}
    ], max_depth := 2)
    FROM kept
), grouped AS (
    SELECT table_name, keys, {{sales_measures}}, avg(shipping_delay_days) AS avg_shipping_delay_days
    FROM keyed
    WHERE applies AND list_count(keys) = len(keys)
    GROUP BY ALL
)
SELECT *, keys[1] AS key_1, keys[2] AS key_2, row_number() OVER (
    PARTITION BY table_name
    ORDER BY CASE
        WHEN table_name = 'sales_by_month' THEN keys[1]::INTEGER * 12 + keys[2]::INTEGER
        WHEN table_name = 'shipping_by_mode' THEN -order_count
        WHEN table_name NOT LIKE '%long' THEN -total_calculated_sales
    END, keys
) AS position
FROM grouped
