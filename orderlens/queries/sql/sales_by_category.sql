SELECT category, {{sales_measures}} FROM ({{completed}}) WHERE category IS NOT NULL GROUP BY category
ORDER BY total_calculated_sales DESC, category
