SELECT
    make_timestamp(epoch_us(coalesce(updated_at, received_at)))::DATE AS event_day,
    coalesce(source_system, 'Unknown') AS source_system,
    count(*) AS message_count,
    count(*) FILTER (data_quality_flag <> 'OK') AS flagged_count,
    count(*) FILTER (data_quality_flag LIKE 'missing%') AS missing_value_count,
    count(*) FILTER (negative_discount OR unusually_high_discount) AS invalid_discount_count,
    count(*) FILTER (unparseable_order_date OR unparseable_ship_date OR ship_before_order) AS date_issue_count,
    count(*) FILTER (sales_mismatch_vs_reported OR profit_mismatch_vs_reported) AS mismatch_count,
    count(*) FILTER (epoch_us(received_at) - epoch_us(updated_at) > 86400000000) AS late_count
FROM ({{messages}})
GROUP BY 1, 2
