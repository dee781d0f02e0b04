WITH issues AS (
    SELECT *, list_position(
        ['missing_value_summary', 'duplicate_summary', 'invalid_discount_summary', 'date_issue_summary',
         'sales_profit_mismatch_summary'], table_name) AS section
    FROM ({{quality_report}})
)
SELECT row_number() OVER (ORDER BY section, issues.position) AS position, "Metric", "Count"
FROM issues
WHERE section IS NOT NULL
