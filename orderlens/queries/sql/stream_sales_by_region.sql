SELECT region, {{sales_measures}}
FROM (SELECT DISTINCT {{content_columns}}, sales_cents, profit_cents, margin_points FROM ({{messages}}))
WHERE order_status = 'Completed'
GROUP BY region
