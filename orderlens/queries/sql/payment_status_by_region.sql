SELECT
    region,
    count(order_id) FILTER (payment_status = 'Failed') AS "Failed",
    count(order_id) FILTER (payment_status = 'Pending') AS "Pending",
    count(order_id) FILTER (payment_status = 'Refunded') AS "Refunded"
FROM ({{kept}})
WHERE payment_status IN ('Failed', 'Pending', 'Refunded')
GROUP BY region
ORDER BY region
