WITH numbered AS (
    SELECT *, row_number() OVER in_file AS place, first(line_text) OVER in_file AS header
    FROM order_file_lines
    WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no, line_id)
)
SELECT
    *,
    coalesce(apply([regexp_replace(header, '^\x{feff}', '')], {{csv_fields}})[1], []) AS names,
    apply([line_text], {{csv_fields}})[1] AS fields,
    list_has_all(names, {{order_column_names}}) AND list_unique(names) = len(names) AS accepted,
    place > 1 AND line_text <> '' AS is_record,
    (is_record AND accepted AND len(fields) = len(names)) IS TRUE AS is_loaded
FROM numbered
