WITH cells AS (
    SELECT
        row_id, order_id, calculated_sales,
        unnest(['region', 'category', 'sub_category']) AS column_name,
        unnest([state, product_name, product_name]) AS basis_value,
        unnest([region, category, sub_category]) AS recorded_value
    FROM ({{kept}})
), known AS MATERIALIZED (
    FROM cells WHERE basis_value NOT IN ('', 'Unknown') AND recorded_value NOT IN ('', 'Unknown')
), majorities AS (
    SELECT
        column_name, basis_value, recorded_value AS usual_value, count(*) AS usual_rows,
        (sum(count(*)) OVER (PARTITION BY column_name, basis_value))::BIGINT AS basis_rows
    FROM known
    GROUP BY column_name, basis_value, recorded_value
    QUALIFY 2 * usual_rows > basis_rows
)
SELECT row_id, column_name, order_id, basis_value, recorded_value, usual_value, usual_rows, basis_rows, calculated_sales
FROM known JOIN majorities USING (column_name, basis_value)
WHERE recorded_value <> usual_value
