WITH judged AS (
    SELECT rule_name, sales_cents, if(rule_name = 'any', len(fired) > 0, rule_name IN fired) AS is_flagged
    FROM (SELECT rule_name FROM ({{rules}}) WHERE rule_name <> 'non_completed_order' UNION ALL SELECT 'any')
    LEFT JOIN ({{completed}}) ON true
)
SELECT
    rule_name,
    count(*) FILTER (is_flagged) AS row_count,
    coalesce(sum(sales_cents) FILTER (is_flagged), 0) / 100 AS flagged_sales,
    flagged_sales * 100 / nullif(sum(sales_cents), 0) AS sales_share
FROM judged
GROUP BY rule_name
