SELECT
    region,
    count(order_id) FILTER (order_status = 'Cancelled') AS "Cancelled",
    count(order_id) FILTER (order_status = 'Returned') AS "Returned"
FROM ({{kept}})
WHERE order_status <> 'Completed'
GROUP BY region
ORDER BY region
