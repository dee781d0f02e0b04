SELECT origin, origin_id, {{value_columns}}, data_quality_flag FROM ({{history_and_feed}}) WHERE kept
