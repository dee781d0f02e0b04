SELECT
    row_id, cleaned_discount, is_percent_string, missing_discount_filled_as_zero, missing_discount_unresolved,
    negative_discount, unusually_high_discount
FROM ({{audited}})
