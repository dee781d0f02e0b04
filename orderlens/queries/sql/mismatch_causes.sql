WITH mismatches AS (
    SELECT *, apply([(sales - calculated_sales) * 100, (profit - calculated_profit) * 100], {{half_even}}) AS gaps
    FROM ({{audited}})
    WHERE sales_mismatch_vs_reported OR profit_mismatch_vs_reported
)
SELECT
    CASE
        WHEN NOT sales_mismatch_vs_reported THEN 'profit_only'
        WHEN missing_discount_filled_as_zero THEN 'filled_discount'
        WHEN negative_discount THEN 'negative_discount'
        WHEN unusually_high_discount THEN 'high_discount'
        WHEN abs(gaps[1]) = 1 THEN 'one_cent'
        ELSE 'unexplained'
    END AS cause,
    count(*) AS row_count,
    coalesce(sum(gaps[1]), 0) / 100 AS sales_gap,
    coalesce(sum(abs(gaps[1])), 0) / 100 AS absolute_sales_gap,
    coalesce(sum(gaps[2]), 0) / 100 AS profit_gap
FROM mismatches
GROUP BY cause
