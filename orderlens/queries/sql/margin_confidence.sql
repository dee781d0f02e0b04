SELECT
    column_name, group_name, count(*) AS margin_rows, avg(profit_margin) AS avg_profit_margin,
    stddev_samp(profit_margin) / sqrt(margin_rows) AS standard_error,
    avg_profit_margin - 1.96 * standard_error AS margin_low, avg_profit_margin + 1.96 * standard_error AS margin_high
FROM (
    UNPIVOT (SELECT profit_margin, region, category, segment FROM ({{completed}}) WHERE profit_margin IS NOT NULL)
    ON region, category, segment INTO NAME column_name VALUE group_name
)
GROUP BY column_name, group_name
