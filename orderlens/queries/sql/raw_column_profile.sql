WITH cells AS (
    SELECT
        column_name, cell[1] AS stored,
        column_name IN ('quantity', 'unit_price', 'sales', 'cost', 'profit') AS is_amount,
        CASE WHEN is_amount THEN apply(cell, {{number}})[1] + 0.0 END AS amount,
        CASE WHEN NOT is_amount THEN apply(cell, {{unmark}})[1] END AS text
    FROM (
        UNPIVOT (SELECT [COLUMNS(* EXCLUDE (row_id))::VARCHAR] AS '\0' FROM raw_orders)
        ON COLUMNS(*) INTO NAME column_name VALUE cell
    )
)
SELECT
    column_name, count(is_amount) AS row_count, count(is_amount) - count(stored) AS null_count,
    count(stored) - count(amount) - count(text) AS marker_count,
    count(*) FILTER (apply([text], {{squish}})[1] = '') AS blank_count,
    count(DISTINCT amount) + count(DISTINCT text) AS distinct_count,
    max(length(text)) AS max_length, min(amount) AS min_value, max(amount) AS max_value
FROM unnest({{order_column_names}}) AS declared(column_name)
LEFT JOIN cells USING (column_name)
GROUP BY column_name
