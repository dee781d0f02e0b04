SELECT
    row_id, order_date, ship_date, shipping_delay_days, order_month, order_year,
    unparseable_order_date, unparseable_ship_date, ship_before_order
FROM ({{audited}})
