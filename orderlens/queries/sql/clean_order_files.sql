WITH source AS (
    SELECT *, row_number() OVER (ORDER BY file_name, line_no, line_id) AS row_id FROM ({{loaded_records}})
), settings AS ({{default_settings}})
SELECT {{value_columns}}, data_quality_flag FROM ({{audited_rows}}) WHERE kept
