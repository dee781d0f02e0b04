WITH summaries AS (
    SELECT unnest(map_entries(MAP {
        'missing_value_summary': MAP {
            'Missing region (filled as Unknown)': count(*) FILTER (missing_region),
            'Missing ship_mode (filled as Unknown)': count(*) FILTER (missing_ship_mode),
            'Missing discount filled as 0': count(*) FILTER (missing_discount_filled_as_zero),
            'Missing discount unresolved (other fields also invalid)': count(*) FILTER (missing_discount_unresolved)},
        'duplicate_summary': MAP {
            'Total raw rows': count(*),
            'Exact duplicate rows removed': count(*) FILTER (NOT kept),
            'Rows remaining after dedup': count(*) FILTER (kept),
            'Conflicting duplicate order_ids (same ID, different data)':
                count(DISTINCT order_id) FILTER (conflicting_duplicate_order_id)},
        'invalid_discount_summary': MAP {
            'Negative discount values flagged': count(*) FILTER (negative_discount),
            'Unusually high discount (>50%) flagged': count(*) FILTER (unusually_high_discount),
            'Discount stored as percent-string (e.g. ''70%'') normalized': count(*) FILTER (is_percent_string)},
        'date_issue_summary': MAP {
            'Unparseable order_date': count(*) FILTER (unparseable_order_date),
            'Unparseable ship_date': count(*) FILTER (unparseable_ship_date),
            'Ship date earlier than order date (flagged)': count(*) FILTER (ship_before_order)},
        'order_status_issue_summary': MAP {
            'Completed orders': count(*) FILTER (order_status = 'Completed'),
            'Cancelled orders': count(*) FILTER (order_status = 'Cancelled'),
            'Returned orders': count(*) FILTER (order_status = 'Returned'),
            'Non-completed orders excluded from completed-sales KPIs': count(*) FILTER (non_completed_order)},
        'sales_profit_mismatch_summary': MAP {
            'Rows where reported sales != calculated_sales': count(*) FILTER (sales_mismatch_vs_reported),
            'Rows where reported profit != calculated_profit': count(*) FILTER (profit_mismatch_vs_reported)},
        'final_clean_vs_flagged_count': MAP {
            'Total rows in cleaned_orders.xlsx': count(*) FILTER (kept),
            'Rows with no quality flag (OK)': count(*) FILTER (data_quality_flag = 'OK'),
            'Rows with at least one quality flag': count(*) FILTER (data_quality_flag <> 'OK')}
    })) AS summary
    FROM ({{audited}})
)
SELECT
    summary.key AS table_name, generate_subscripts(map_keys(summary.value), 1) AS position,
    unnest(map_keys(summary.value)) AS "Metric", unnest(map_values(summary.value)) AS "Count"
FROM summaries
