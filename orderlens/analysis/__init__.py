"""Follow-up analyses for the reports: root causes of issues, their financial impact, and breakdowns of averages."""
