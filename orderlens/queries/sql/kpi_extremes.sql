WITH entries AS (
    SELECT
        table_name, order_count,
        if(table_name = 'sales_by_subcategory', key_1, coalesce(key_2, '')) AS parent,
        if(table_name = 'sales_by_subcategory', key_2, key_1) AS group_name,
        unnest(['total_calculated_sales', 'total_calculated_profit', 'avg_profit_margin', 'order_count']) AS measure,
        unnest([total_calculated_sales, total_calculated_profit, avg_profit_margin, order_count]) AS value
    FROM ({{kpi_rows}})
    WHERE table_name NOT IN ('sales_by_month', 'shipping_by_mode', 'payment_status_by_region_long')
)
SELECT
    table_name, parent, measure, extreme, group_name,
    rank() OVER (PARTITION BY table_name, parent, measure, extreme ORDER BY direction * round(value, 9)) AS place,
    value, order_count
FROM entries, (VALUES ('highest', -1), ('lowest', 1)) AS ends(extreme, direction)
WHERE value IS NOT NULL AND (measure = 'order_count') = (table_name = 'order_status_by_region_long')
QUALIFY place <= 3
