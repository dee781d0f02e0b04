WITH orders AS (SELECT *, (payment_status IN ('Failed', 'Refunded')) IS NOT TRUE AS counts FROM ({{completed}}))
SELECT
    region,
    coalesce(sum(sales_cents) FILTER (counts), 0) / 100 AS total_calculated_sales,
    coalesce(sum(profit_cents) FILTER (counts), 0) / 100 AS total_calculated_profit,
    count(order_id) FILTER (counts) AS order_count,
    coalesce(sum(sales_cents) FILTER (NOT counts), 0) / 100 AS excluded_sales,
    sum(profit_cents) FILTER (counts) / nullif(sum(sales_cents) FILTER (counts AND profit_cents IS NOT NULL), 0)
        AS weighted_margin
FROM orders
GROUP BY region
