WITH orders AS MATERIALIZED (
    SELECT category, sub_category, profit_margin FROM ({{completed}}) WHERE profit_margin IS NOT NULL
)
SELECT
    category, line.sub_category,
    count(*) FILTER (orders.sub_category = line.sub_category) AS margin_rows,
    favg(profit_margin) FILTER (orders.sub_category = line.sub_category) AS avg_profit_margin,
    favg(profit_margin) AS category_margin,
    favg(profit_margin) FILTER (orders.sub_category IS DISTINCT FROM line.sub_category) AS margin_without,
    round(margin_without - category_margin, 8) AS drag
FROM (SELECT DISTINCT category, sub_category FROM orders WHERE sub_category IS NOT NULL) AS line
JOIN orders USING (category)
GROUP BY category, line.sub_category
