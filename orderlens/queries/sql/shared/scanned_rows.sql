-- The rows of "source" with every form of "no value" as null.
SELECT
    COLUMNS(lambda name: NOT list_contains({{order_column_names}}, name)),
    CASE WHEN isfinite(COLUMNS('^(quantity|unit_price|sales|cost|profit)$'))
        THEN COLUMNS('^(quantity|unit_price|sales|cost|profit)$') + 0.0 END AS '\0',
    apply([COLUMNS(
        '^((order|ship)_(id|date|mode|status)|customer_.*|segment|region|state|city'
        || '|.*category|product_name|discount|payment_status)$'
    )], {{unmark}})[1] AS '\0'
FROM source
