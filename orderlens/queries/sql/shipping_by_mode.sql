SELECT ship_mode, avg(shipping_delay_days) AS avg_shipping_delay_days, count(order_id) AS order_count
FROM ({{completed}})
GROUP BY ship_mode
ORDER BY order_count DESC, ship_mode
