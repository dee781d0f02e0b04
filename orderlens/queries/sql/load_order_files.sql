SELECT * EXCLUDE (also_compared) FROM ({{loaded_records}})
