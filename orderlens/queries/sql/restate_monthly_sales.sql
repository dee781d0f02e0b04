WITH updated AS (
    SELECT order_year, order_month, {{sales_totals}}
    FROM ({{history_and_feed}})
    WHERE kept AND order_status = 'Completed' AND order_date IS NOT NULL
    GROUP BY order_year, order_month
)
SELECT *, CASE
    WHEN previous_order_count IS NULL THEN 'new'
    WHEN (total_calculated_sales, total_calculated_profit, order_count)
        = (previous_sales, previous_profit, previous_order_count) THEN 'unchanged'
    ELSE 'restated'
END AS change_kind
FROM updated
LEFT JOIN ({{sales_by_month}}) AS stored(order_year, order_month, previous_sales, previous_profit, previous_order_count)
    USING (order_year, order_month)
