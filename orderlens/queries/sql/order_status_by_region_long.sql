SELECT region, order_status, count(order_id) AS order_count
FROM ({{kept}})
WHERE order_status <> 'Completed'
GROUP BY region, order_status
ORDER BY region, order_status
