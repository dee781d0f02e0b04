missing_region, missing_ship_mode, missing_discount_filled_as_zero, missing_discount_unresolved, negative_discount,
unusually_high_discount, unparseable_order_date, unparseable_ship_date, ship_before_order,
sales_mismatch_vs_reported, profit_mismatch_vs_reported, non_completed_order
