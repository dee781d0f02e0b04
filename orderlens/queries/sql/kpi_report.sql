WITH kpis AS MATERIALIZED ({{kpi_rows}}),
cells AS (
    SELECT
        table_name, position, key_1, key_2,
        unnest(['total_calculated_sales', 'total_calculated_profit', 'order_count', 'avg_profit_margin',
                'avg_shipping_delay_days']) AS measure,
        unnest([total_calculated_sales, total_calculated_profit, order_count, avg_profit_margin,
                avg_shipping_delay_days]) AS value
    FROM kpis
)
FROM cells
WHERE CASE table_name
    WHEN 'payment_status_by_region_long' THEN false
    WHEN 'order_status_by_region_long' THEN measure = 'order_count'
    WHEN 'shipping_by_mode' THEN measure IN ('order_count', 'avg_shipping_delay_days')
    WHEN 'sales_by_month' THEN measure NOT LIKE 'avg%'
    ELSE measure <> 'avg_shipping_delay_days'
END
UNION ALL
SELECT
    replace(table_name, '_long', ''), dense_rank() OVER (PARTITION BY table_name ORDER BY key_1),
    key_1, NULL, key_2, coalesce(order_count, 0)
FROM (SELECT DISTINCT table_name, key_1 FROM kpis WHERE table_name LIKE '%long')
JOIN (SELECT DISTINCT table_name, key_2 FROM kpis) USING (table_name)
LEFT JOIN kpis USING (table_name, key_1, key_2)
