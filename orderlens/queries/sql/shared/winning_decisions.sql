SELECT *, apply([verdict], {{tidy}})[1] AS ruling
FROM review_decisions
WHERE ruling IN ('Keep', 'Drop') OR (ruling = 'Amend' AND isfinite(amended_discount))
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY reviewed_at DESC NULLS LAST, review_id DESC) = 1
