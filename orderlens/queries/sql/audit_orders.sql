SELECT
    row_id, {{value_columns}}, data_quality_flag,
    {{row_rule_columns}}, exact_duplicate_row, conflicting_duplicate_order_id, kept
FROM ({{audited}})
