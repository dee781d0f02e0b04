SELECT "Metric", "Count" FROM ({{quality_report}}) WHERE table_name = 'date_issue_summary'
