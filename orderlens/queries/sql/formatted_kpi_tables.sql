SELECT
    table_name, position, key_1, key_2,
    apply([total_calculated_sales], {{currency}})[1] AS total_calculated_sales,
    apply([total_calculated_profit], {{currency}})[1] AS total_calculated_profit,
    order_count,
    if(table_name = 'sales_by_month', NULL, apply([avg_profit_margin], {{percent}})[1]) AS avg_profit_margin
FROM ({{kpi_rows}})
WHERE table_name LIKE 'sales%' OR table_name = 'profit_margin_by_segment'
