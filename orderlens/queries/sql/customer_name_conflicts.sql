WITH names AS (
    SELECT customer_id, customer_name, count(*) AS n
    FROM ({{kept}})
    WHERE customer_id IS NOT NULL AND customer_name <> ''
    GROUP BY ALL
)
SELECT
    customer_id, count(*) AS name_count, sum(n)::BIGINT AS row_count,
    first(customer_name ORDER BY n DESC, customer_name) AS usual_name, max(n) AS usual_name_rows
FROM names
GROUP BY customer_id
HAVING count(*) > 1
