WITH versions AS (
    SELECT *, to_json(struct_pack({{content_columns}}))->>'$.*' AS cells
    FROM ({{kept}})
    WHERE conflicting_duplicate_order_id
), compared AS (
    SELECT *, first(row_id) OVER same_id AS earliest, first(cells) OVER same_id AS first_cells
    FROM versions
    WINDOW same_id AS (PARTITION BY order_id ORDER BY row_id)
)
SELECT
    order_id, row_id, copies, sales, order_status, data_quality_flag, earliest AS first_row_id,
    coalesce(array_to_string([
        field[1] FOR field IN list_zip({{order_column_names}}, cells, first_cells) IF field[2] IS DISTINCT FROM field[3]
    ], ','), '') AS differs_in
FROM compared
