SELECT feed_id, source_system, {{value_columns}}, data_quality_flag FROM ({{messages}})
