FROM ({{messages}})
WHERE order_id <> 'ORD-0000-0000000000'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY coalesce(updated_at, received_at) DESC, feed_id DESC) = 1
