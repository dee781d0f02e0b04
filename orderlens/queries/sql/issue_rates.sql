SELECT
    rule_name,
    count(*) FILTER (rule_name IN fired) AS raw_hits, raw_hits / nullif(count(row_id), 0) AS raw_rate,
    count(*) FILTER (kept AND rule_name IN fired) AS kept_hits,
    kept_hits / nullif(count(*) FILTER (kept), 0) AS kept_rate
FROM ({{rules}}) LEFT JOIN ({{audited}}) ON true
GROUP BY rule_name
