customer_name, segment, region, state, city, category, sub_category, product_name, ship_mode,
payment_status, order_status
