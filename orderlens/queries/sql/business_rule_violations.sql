WITH cells AS (
    SELECT column_name, cell[1] AS text, count(*) AS n
    FROM (
        UNPIVOT (SELECT [COLUMNS(*)::VARCHAR] AS '\0' FROM ({{cleaned_orders}}))
        ON COLUMNS(*) INTO NAME column_name VALUE cell
    )
    GROUP BY ALL
), rules AS (
    SELECT business_rules.*, (CASE check_kind
        WHEN 'required' THEN column_type IS NOT NULL
        WHEN 'minimum' THEN column_type IN ('BIGINT', 'DOUBLE') AND isfinite(threshold)
        WHEN 'maximum' THEN column_type IN ('BIGINT', 'DOUBLE') AND isfinite(threshold)
        WHEN 'one_of' THEN column_type = 'VARCHAR' AND allowed_values IS NOT NULL
    END) IS TRUE AS usable
    FROM business_rules LEFT JOIN (DESCRIBE {{cleaned_orders}}) USING (column_name)
), counted AS (
    SELECT rule_id, rule_name, enabled, usable, coalesce(sum(n) FILTER (CASE check_kind
        WHEN 'required' THEN coalesce(text, '') = ''
        WHEN 'minimum' THEN try_cast(text AS DOUBLE) < threshold
        WHEN 'maximum' THEN try_cast(text AS DOUBLE) > threshold
        WHEN 'one_of' THEN NOT list_contains(apply(allowed_values, {{tidy}}), apply([text], {{tidy}})[1])
    END), 0)::BIGINT AS broken
    FROM rules LEFT JOIN cells USING (column_name)
    GROUP BY rule_id, rule_name, enabled, usable
)
SELECT
    rule_id, rule_name,
    CASE
        WHEN enabled IS NOT TRUE THEN 'disabled' WHEN NOT usable THEN 'invalid'
        WHEN broken > 0 THEN 'failed' ELSE 'passed'
    END AS outcome,
    CASE WHEN enabled AND usable THEN broken END AS violation_count
FROM counted
