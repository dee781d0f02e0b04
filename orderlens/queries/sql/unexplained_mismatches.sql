SELECT
    row_id, order_id, quantity, unit_price, cleaned_discount, sales, calculated_sales,
    apply([(sales - calculated_sales) * 100], {{half_even}})[1] / 100 AS sales_gap
FROM ({{audited}})
WHERE sales_mismatch_vs_reported
    AND NOT (missing_discount_filled_as_zero OR negative_discount OR unusually_high_discount)
