SELECT 'cleaned' AS bundle, 'cleaned_orders' AS table_name, count(*) AS row_count FROM ({{kept}})
UNION ALL
SELECT 'quality', 'flagged_rows', count(*) FROM ({{flagged_rows}})
UNION ALL
SELECT 'quality', table_name, count(*) FROM ({{quality_report}}) GROUP BY table_name
UNION ALL
SELECT 'kpi', table_name, count(DISTINCT position)
FROM unnest([
    'sales_by_region', 'sales_by_category', 'sales_by_subcategory', 'profit_margin_by_segment', 'sales_by_month',
    'shipping_by_mode', 'order_status_by_region', 'order_status_by_region_long', 'payment_status_by_region'
]) AS published(table_name)
LEFT JOIN ({{kpi_report}}) USING (table_name)
GROUP BY table_name
