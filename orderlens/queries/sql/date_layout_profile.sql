WITH cells AS (
    SELECT unnest(['order_date', 'ship_date']) AS column_name, unnest([order_date, ship_date]) AS text
    FROM ({{scanned}})
), readings AS (
    SELECT column_name, text, apply([text], {{date_reading}})[1] AS reading FROM cells, ({{default_settings}})
), judged AS (
    SELECT
        column_name, reading,
        CASE WHEN text IS NULL THEN 'missing' WHEN reading.day IS NULL THEN 'unreadable' ELSE reading.layout END
            AS layout
    FROM readings
)
SELECT
    column_name, layout, count(judged.layout) AS row_count,
    min(reading.day) AS first_date, max(reading.day) AS last_date
FROM (
    FROM unnest(['order_date', 'ship_date']) AS names(column_name),
        unnest(['D Mon YYYY', 'M/D/YYYY', 'D-M-YYYY', 'YYYY-M-D', 'missing', 'unreadable']) AS layouts(layout)
)
LEFT JOIN judged USING (column_name, layout)
GROUP BY column_name, layout
