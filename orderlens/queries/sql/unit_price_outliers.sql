WITH priced AS MATERIALIZED (
    SELECT row_id, order_id, product_name, unit_price FROM ({{kept}}) WHERE unit_price > 0 AND product_name <> ''
), products AS (
    SELECT product_name, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price, count(*) AS product_rows
    FROM priced
    GROUP BY product_name
)
SELECT priced.*, median_price, product_rows, unit_price / median_price AS price_ratio
FROM priced JOIN products USING (product_name)
WHERE product_rows >= 10 AND (price_ratio > 4 OR price_ratio < 0.25)
