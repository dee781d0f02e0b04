WITH source AS (SELECT DISTINCT * FROM order_feed), settings AS ({{default_settings}})
SELECT *, list_where({{rule_names}}[:12], [{{row_rule_columns}}]) AS fired, {{flag_text}} AS data_quality_flag
FROM ({{checked_rows}})
