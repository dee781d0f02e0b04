WITH longest AS (
    SELECT
        coalesce(max(length(COLUMNS(lambda name: name NOT SIMILAR TO 'quantity|cost|.*(price|discount|sales|profit).*')
            ::VARCHAR)), 0) AS '\0',
        coalesce(max(length(
            apply([COLUMNS('^(quantity|cost|.*(price|discount|sales|profit).*)$')], {{plain_decimal}})[1])), 0) AS '\0'
    FROM ({{cleaned_orders}})
)
SELECT column_name, greatest(longest_value, length(column_name)) AS max_len, least(max_len + 3, 40) AS width
FROM (UNPIVOT longest ON COLUMNS(*) INTO NAME column_name VALUE longest_value)
