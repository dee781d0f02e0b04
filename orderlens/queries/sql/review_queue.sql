SELECT
    row_id, order_id, data_quality_flag, greatest(abs(sales), abs(calculated_sales), 0) AS amount_at_stake,
    row_number() OVER (ORDER BY amount_at_stake DESC, row_id) AS queue_position
FROM ({{kept}}) ANTI JOIN ({{winning_decisions}}) USING (row_id)
WHERE conflicting_duplicate_order_id OR negative_discount OR unusually_high_discount
