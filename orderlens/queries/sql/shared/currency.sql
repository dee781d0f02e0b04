lambda d: CASE
    WHEN d > 0 THEN '$' || format('{:,.2f}', d::VARCHAR::DECIMAL(38, 2))
    WHEN d < 0 THEN '($' || format('{:,.2f}', -d::VARCHAR::DECIMAL(38, 2)) || ')'
    WHEN d = 0 THEN '-' END
