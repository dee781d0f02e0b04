WITH RECURSIVE names AS MATERIALIZED (
    SELECT
        product_name, count(*) AS row_count, regexp_replace(product_name, '[^0-9]', '', 'g') AS digits,
        regexp_extract_all(product_name, '(?s).') AS letters
    FROM ({{kept}})
    WHERE product_name <> ''
    GROUP BY product_name
), near AS (
    SELECT
        a.product_name AS one, b.product_name AS other, a.letters AS x, b.letters AS y,
        list_position([pair[1] IS DISTINCT FROM pair[2] FOR pair IN list_zip(x, y)], true) AS at_edit
    FROM names AS a JOIN names AS b USING (digits)
    WHERE abs(len(a.letters) - len(b.letters)) <= 1 AND a.product_name <> b.product_name
), links AS MATERIALIZED (
    SELECT one, other FROM near
    WHERE x[at_edit + (len(x) >= len(y))::INTEGER:] = y[at_edit + (len(y) >= len(x))::INTEGER:]
), reachable(name, other) AS (
    SELECT product_name, product_name FROM names
    UNION
    SELECT name, links.other FROM reachable JOIN links ON reachable.other = links.one
)
SELECT
    name AS product_name, max(row_count) FILTER (other = name) AS row_count,
    first(other ORDER BY names.row_count DESC, other) AS usual_name, count(*) AS group_size
FROM reachable JOIN names ON other = names.product_name
GROUP BY name
