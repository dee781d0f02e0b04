WITH source AS (SELECT *, NULL AS also_compared FROM raw_orders), settings AS ({{default_settings}})
FROM ({{audited_rows}})
