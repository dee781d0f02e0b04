SELECT
    coalesce(nullif(concat_ws(',',
        if(grouping(region), NULL, 'region'), if(grouping(category), NULL, 'category'),
        if(grouping(segment), NULL, 'segment'), if(grouping(order_year), NULL, 'order_year')
    ), ''), 'all') AS grouped_by,
    region, category, segment, order_year, {{sales_measures}}
FROM ({{completed}})
GROUP BY CUBE (region, category, segment, order_year)
HAVING count(*) > 0
    AND (grouping(category) = 1 OR category IS NOT NULL)
    AND (grouping(segment) = 1 OR segment IS NOT NULL)
    AND (grouping(order_year) = 1 OR order_year IS NOT NULL)
