SELECT category, sub_category, {{sales_measures}}
FROM ({{completed}})
WHERE category IS NOT NULL AND sub_category IS NOT NULL
GROUP BY category, sub_category
ORDER BY total_calculated_sales DESC, category, sub_category
