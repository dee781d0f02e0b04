"""Published data quality and KPI reports, and their display formatting."""
