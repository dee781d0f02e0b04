WITH source AS (FROM raw_orders) FROM ({{scanned_rows}})
