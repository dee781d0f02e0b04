SELECT
    row_id, sales, profit, calculated_sales, calculated_profit, profit_margin,
    sales_mismatch_vs_reported, profit_mismatch_vs_reported
FROM ({{audited}})
