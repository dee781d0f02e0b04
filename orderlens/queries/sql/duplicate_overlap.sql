WITH ids AS (
    SELECT bool_or(exact_duplicate_row) AS exact, bool_or(conflicting_duplicate_order_id) AS conflicting, count(*) AS n
    FROM ({{audited}})
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT overlap_kind, count(n) AS id_count, coalesce(sum(n), 0)::BIGINT AS row_count
FROM (VALUES ('exact_only', true, false), ('conflict_only', false, true), ('both', true, true))
    AS kinds(overlap_kind, exact, conflicting)
LEFT JOIN ids USING (exact, conflicting)
GROUP BY overlap_kind
