SELECT
    order_id, count(*) AS row_count, count(DISTINCT first_row_id) AS version_count,
    version_count > 1 AS versions_differ
FROM ({{audited}})
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(*) > 1
