SELECT order_date, region, {{sales_totals}}
FROM ({{latest_messages}})
WHERE order_status = 'Completed' AND order_date IS NOT NULL
GROUP BY order_date, region
