SELECT DISTINCT order_id, data_quality_flag FROM ({{audited}}) WHERE data_quality_flag <> 'OK'
