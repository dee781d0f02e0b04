order_id, order_date, ship_date, shipping_delay_days, order_month, order_year, customer_id, customer_name, segment,
region, state, city, category, sub_category, product_name, ship_mode, quantity, unit_price, cleaned_discount, sales,
cost, profit, calculated_sales, calculated_profit, profit_margin, payment_status, order_status
