WITH usual AS (
    SELECT place, count(*) FILTER (fired) AS usual_hits, count(*) AS orders
    FROM (SELECT unnest(range(1, 13)) AS place, unnest([{{row_rule_columns}}]) AS fired FROM ({{audited}}))
    GROUP BY place
), hits AS (
    SELECT source_system, received_day, place, count(*) FILTER (hit) AS hits, count(*) AS message_count
    FROM (
        SELECT
            coalesce(source_system, 'Unknown') AS source_system,
            make_timestamp(epoch_us(received_at))::DATE AS received_day,
            unnest(range(1, 13)) AS place,
            unnest([{{row_rule_columns}}]) AS hit
        FROM ({{messages}})
    )
    GROUP BY ALL
)
SELECT
    source_system, received_day, message_count,
    coalesce(string_agg({{rule_names}}[place], '; ' ORDER BY place) FILTER (
        hits >= 5 AND hits * coalesce(orders, 1) > 3 * coalesce(usual_hits, 0) * message_count
    ), '') AS breached_rules,
    if(breached_rules = '', message_count, 0) AS released_count,
    message_count - released_count AS held_count
FROM hits LEFT JOIN usual USING (place)
GROUP BY source_system, received_day, message_count
