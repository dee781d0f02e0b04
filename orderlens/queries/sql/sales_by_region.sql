SELECT region, {{sales_measures}} FROM ({{completed}}) GROUP BY region
ORDER BY total_calculated_sales DESC, region
