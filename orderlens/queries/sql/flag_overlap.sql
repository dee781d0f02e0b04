WITH combinations AS (SELECT fired, count(*) AS n FROM ({{audited}}) GROUP BY fired)
SELECT
    a.rule_name AS rule_a, b.rule_name AS rule_b,
    coalesce(sum(n) FILTER (a.rule_name IN fired), 0)::BIGINT AS a_count,
    coalesce(sum(n) FILTER (b.rule_name IN fired), 0)::BIGINT AS b_count,
    coalesce(sum(n) FILTER (a.rule_name IN fired AND b.rule_name IN fired), 0)::BIGINT AS both_count,
    both_count / nullif(a_count + b_count - both_count, 0) AS overlap_share
FROM ({{rules}}) AS a
JOIN ({{rules}}) AS b ON a.rule_no < b.rule_no
LEFT JOIN combinations ON true
GROUP BY rule_a, rule_b
