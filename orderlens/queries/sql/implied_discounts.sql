WITH suspects AS (
    SELECT *, apply(
        [quantity * unit_price * (1 - rate) * 100
         FOR rate IN [cleaned_discount, -cleaned_discount, cleaned_discount / 100, 0]],
        {{half_even}}) AS cents_by_reading
    FROM ({{audited}})
    WHERE missing_discount_filled_as_zero OR negative_discount OR unusually_high_discount
), judged AS (
    SELECT *, apply([(sales - cents / 100) * 100 FOR cents IN cents_by_reading], {{half_even}}) AS gaps FROM suspects
)
SELECT
    row_id, order_id, cleaned_discount,
    apply([(1 - sales / nullif(quantity * unit_price, 0)) * 10000], {{half_even}})[1] / 10000 AS implied_discount,
    CASE
        WHEN implied_discount IS NULL THEN 'undecidable'
        WHEN missing_discount_filled_as_zero AND abs(gaps[4]) <= 1 THEN 'no_discount'
        WHEN abs(gaps[1]) <= 1 THEN 'as_recorded'
        WHEN abs(gaps[2]) <= 1 THEN 'sign_error'
        WHEN abs(gaps[3]) <= 1 THEN 'percent_as_number'
        WHEN abs(gaps[4]) <= 1 THEN 'no_discount'
        WHEN implied_discount BETWEEN 0 AND 0.5 THEN 'other_discount'
        ELSE 'unexplained'
    END AS finding
FROM judged
