WITH cells AS (
    SELECT
        coalesce(source_system, 'Unknown') AS source_system,
        unnest(apply([order_date, ship_date], {{squish}})) AS text
    FROM (SELECT DISTINCT * FROM order_feed)
), readings AS (
    SELECT
        source_system, if(text LIKE '%/%', '/', '-') AS separator,
        text NOT LIKE '%0000' AND try_strptime(replace(text, '-', '/'), '%m/%d/%Y') IS NOT NULL AS month_first,
        text NOT LIKE '%0000' AND try_strptime(replace(text, '-', '/'), '%d/%m/%Y') IS NOT NULL AS day_first
    FROM cells
    WHERE regexp_full_match(text, '\d\d?(/\d\d?/|-\d\d?-)\d{4}')
)
SELECT
    source_system, separator,
    count(*) FILTER (month_first AND NOT day_first) AS month_first_only,
    count(*) FILTER (day_first AND NOT month_first) AS day_first_only,
    count(*) FILTER (month_first AND day_first) AS either_way,
    count(*) FILTER (NOT month_first AND NOT day_first) AS neither_way,
    if(separator = '/', day_first_only, month_first_only) / nullif(month_first_only + day_first_only, 0)
        AS contrary_share
FROM readings
GROUP BY source_system, separator
