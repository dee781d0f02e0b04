SELECT order_year, order_month, {{sales_totals}}
FROM ({{completed}})
WHERE order_date IS NOT NULL
GROUP BY order_year, order_month
ORDER BY order_year, order_month
