WITH decided AS (
    SELECT
        *,
        if(ruling = 'Amend', apply([amended_discount * 10000], {{half_even}})[1] / 10000, cleaned_discount) AS rate
    FROM ({{kept}}) LEFT JOIN ({{winning_decisions}}) USING (row_id)
    WHERE ruling IS DISTINCT FROM 'Drop'
), recalculated AS (
    SELECT
        *,
        apply([quantity * unit_price * (1 - rate) * 100], {{half_even}})[1] / 100 AS new_sales,
        apply([(new_sales - cost) * 100], {{half_even}})[1] / 100 AS new_profit
    FROM decided
)
SELECT
    row_id, order_id,
    CASE ruling WHEN 'Keep' THEN 'kept' WHEN 'Amend' THEN 'amended' ELSE 'unreviewed' END AS review_state,
    review_id, rate AS cleaned_discount, new_sales AS calculated_sales, new_profit AS calculated_profit,
    apply([new_profit / nullif(new_sales, 0) * 10000], {{half_even}})[1] / 10000 AS profit_margin,
    data_quality_flag
FROM recalculated
