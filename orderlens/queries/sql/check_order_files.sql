SELECT
    file_name, accepted,
    coalesce(array_to_string(list_sort([n FOR n IN {{order_column_names}} IF n NOT IN names]), ','), '')
        AS missing_columns,
    coalesce(array_to_string(list_sort(list_distinct([n FOR n IN names IF n NOT IN {{order_column_names}}])), ','), '')
        AS extra_columns,
    count(*) FILTER (is_record) AS record_count,
    count(*) FILTER (is_loaded) AS loaded_count,
    record_count - loaded_count AS rejected_count
FROM ({{export_lines}})
GROUP BY file_name, accepted, names
