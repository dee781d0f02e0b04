WITH counted AS (
    SELECT order_id, count(DISTINCT [COLUMNS(* EXCLUDE (order_id))]) AS '\0'
    FROM (SELECT {{content_columns}} FROM ({{audited}}) WHERE conflicting_duplicate_order_id)
    GROUP BY order_id
)
SELECT order_id, replace(name, 'cleaned_', '') AS field, value_count
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (order_id)) INTO NAME name VALUE value_count)
WHERE value_count > 1
