SELECT
    threshold_percent,
    count(row_id) AS rows_above,
    count(*) FILTER (kept AND NOT non_completed_order) AS completed_rows_above,
    coalesce(sum(sales_cents) FILTER (kept AND NOT non_completed_order), 0) / 100 AS completed_sales_above,
    coalesce(sum(profit_cents) FILTER (kept AND NOT non_completed_order), 0) / 100 AS completed_profit_above
FROM range(5, 101, 5) AS cutoffs(threshold_percent)
LEFT JOIN ({{audited}}) ON exact_discount > threshold_percent / 100
GROUP BY threshold_percent
