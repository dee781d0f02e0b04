SELECT region, payment_status, count(order_id) AS order_count
FROM ({{kept}})
WHERE payment_status IN ('Failed', 'Pending', 'Refunded')
GROUP BY region, payment_status
ORDER BY region, payment_status
