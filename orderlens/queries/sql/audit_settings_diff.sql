WITH second_opinion AS (
    WITH source AS (SELECT *, NULL AS also_compared FROM raw_orders),
    settings AS (SELECT 0.25::DOUBLE AS high_discount, true AS slashed_day_first, true AS any_difference_conflicts)
    FROM ({{audited_rows}})
)
SELECT
    row_id, a.order_id, a.order_date AS old_order_date, b.order_date AS new_order_date,
    a.ship_date AS old_ship_date, b.ship_date AS new_ship_date, a.kept AS old_kept, b.kept AS new_kept,
    a.data_quality_flag AS old_data_quality_flag, b.data_quality_flag AS new_data_quality_flag
FROM ({{audited}}) AS a
JOIN second_opinion AS b USING (row_id)
WHERE a.order_date IS DISTINCT FROM b.order_date OR a.ship_date IS DISTINCT FROM b.ship_date
    OR a.kept <> b.kept OR a.data_quality_flag <> b.data_quality_flag
