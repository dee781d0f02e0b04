WITH stored AS (
    SELECT row_id, [{{text_columns}}, order_date, ship_date, discount] AS raw_values FROM raw_orders
), cells AS (
    SELECT
        row_id, fired,
        unnest(['customer_name', 'segment', 'region', 'state', 'city', 'category', 'sub_category', 'product_name',
                'ship_mode', 'payment_status', 'order_status', 'order_date', 'ship_date', 'discount']) AS column_name,
        unnest(raw_values) AS raw_value,
        unnest([{{text_columns}}, order_date::VARCHAR, ship_date::VARCHAR,
                apply([cleaned_discount], {{plain_decimal}})[1]]) AS cleaned_value
    FROM stored JOIN ({{audited}}) USING (row_id)
)
SELECT row_id, column_name, raw_value, cleaned_value, CASE
    WHEN list_has_any(fired, ['missing_' || column_name, 'missing_' || column_name || '_filled_as_zero']) THEN 'filled'
    WHEN cleaned_value IS NULL THEN 'nulled'
    ELSE 'rewritten'
END AS change_kind
FROM cells
WHERE raw_value IS DISTINCT FROM cleaned_value
