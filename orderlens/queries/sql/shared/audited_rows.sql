-- The rows of "source", whose row_id gives their order, with all fourteen rules.
WITH grouped AS (
    SELECT *, count(*) OVER equal AS copies, min(row_id) OVER equal AS first_row_id
    FROM ({{checked_rows}})
    WINDOW equal AS (PARTITION BY {{content_columns}}, also_compared)
), judged AS (
    SELECT
        *,
        row_id = first_row_id AS kept,
        copies > 1 AS exact_duplicate_row,
        order_id IS NOT NULL AND if(
            any_difference_conflicts,
            count(*) OVER same_id > copies,
            count(*) OVER same_id > 1 AND min(copies) OVER same_id = 1
        ) AS conflicting_duplicate_order_id
    FROM grouped
    WINDOW same_id AS (PARTITION BY order_id)
)
SELECT
    *,
    list_where({{rule_names}}, [{{row_rule_columns}}, exact_duplicate_row, conflicting_duplicate_order_id]) AS fired,
    {{flag_text}} AS data_quality_flag
FROM judged
