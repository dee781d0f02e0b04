WITH spellings AS (
    SELECT upper(replace(apply([order_id], {{squish}})[1], ' ', '')) AS standard_id, order_id, count(*) AS row_count
    FROM ({{scanned}})
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT *, count(*) OVER (PARTITION BY standard_id) AS spelling_count FROM spellings QUALIFY spelling_count > 1
