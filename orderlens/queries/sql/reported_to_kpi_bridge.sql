WITH cents AS (
    SELECT
        region, kept, non_completed_order, kept AND NOT non_completed_order AS counts,
        coalesce(apply([sales * 100], {{half_even}})[1], 0) AS reported, coalesce(sales_cents, 0) AS calculated
    FROM ({{audited}})
)
SELECT
    region,
    sum(reported) / 100 AS reported_sales,
    sum(if(kept, 0, reported)) / 100 AS duplicate_sales,
    sum(if(kept AND non_completed_order, reported, 0)) / 100 AS non_completed_sales,
    sum(if(counts, calculated - reported, 0)) / 100 AS recalculation,
    sum(if(counts, calculated, 0)) / 100 AS kpi_sales
FROM cents
GROUP BY region
