WITH months AS MATERIALIZED (
    SELECT
        order_year, order_month, rule_name, count(*) AS row_count, count(*) FILTER (rule_name IN fired) AS hits,
        hits / row_count AS rate
    FROM ({{audited}}), ({{rules}})
    GROUP BY order_year, order_month, rule_name
)
SELECT *, (
    SELECT sum(earlier.hits) / sum(earlier.row_count)
    FROM months AS earlier
    WHERE earlier.rule_name = months.rule_name
        AND (months.order_year - earlier.order_year) * 12 + months.order_month - earlier.order_month BETWEEN 1 AND 3
) AS prior_rate
FROM months
