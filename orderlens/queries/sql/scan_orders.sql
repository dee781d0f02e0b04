SELECT
    row_id, order_id, order_date, ship_date, customer_id, customer_name, segment, region, state, city, category,
    sub_category, product_name, ship_mode, quantity, unit_price, discount, sales, cost, profit, payment_status,
    order_status
FROM ({{scanned}})
