SELECT segment, {{sales_measures}} FROM ({{completed}}) WHERE segment IS NOT NULL GROUP BY segment
ORDER BY total_calculated_sales DESC, segment
