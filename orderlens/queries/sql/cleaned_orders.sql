SELECT {{value_columns}}, data_quality_flag FROM ({{kept}})
