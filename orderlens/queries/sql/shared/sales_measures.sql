{{sales_totals}}, sum(margin_points) / (count(margin_points) * 10000) AS avg_profit_margin
