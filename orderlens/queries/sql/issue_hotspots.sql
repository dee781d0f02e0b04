WITH judged AS MATERIALIZED (
    SELECT
        rule_name, rule_name IN fired AS hit,
        customer_id, segment, state, city, sub_category, product_name, ship_mode
    FROM ({{audited}}), ({{rules}})
), overall AS (
    SELECT rule_name, count(*) AS all_rows, count(*) FILTER (hit) AS all_hits FROM judged GROUP BY rule_name
), by_value AS (
    SELECT rule_name, column_name, column_value, count(*) AS row_count, count(*) FILTER (hit) AS hits
    FROM (UNPIVOT judged ON COLUMNS(* EXCLUDE (rule_name, hit)) INTO NAME column_name VALUE column_value)
    GROUP BY ALL
)
SELECT by_value.*, hits / row_count AS rate, rate / (all_hits / all_rows) AS lift
FROM by_value JOIN overall USING (rule_name)
WHERE hits >= 10 AND hits * all_rows >= 2 * all_hits * row_count
