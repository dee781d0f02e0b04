WITH orders AS (
    SELECT
        region, profit_margin,
        avg(profit_margin) OVER (PARTITION BY category, sub_category) AS line_margin,
        avg(profit_margin) OVER () AS all_margin
    FROM ({{completed}})
    WHERE profit_margin IS NOT NULL
)
SELECT
    region, count(*) AS margin_rows, favg(profit_margin) AS avg_profit_margin, favg(line_margin) AS expected_margin,
    any_value(all_margin) AS overall_margin,
    round(expected_margin - overall_margin, 8) AS mix_effect,
    round(avg_profit_margin - expected_margin, 8) AS rate_effect
FROM orders
GROUP BY region
