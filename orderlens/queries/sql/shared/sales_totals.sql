coalesce(sum(sales_cents), 0) / 100 AS total_calculated_sales,
coalesce(sum(profit_cents), 0) / 100 AS total_calculated_profit,
count(order_id) AS order_count
