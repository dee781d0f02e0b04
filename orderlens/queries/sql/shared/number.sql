lambda n: CASE
    WHEN regexp_full_match(n, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(n AS DOUBLE))
    THEN try_cast(n AS DOUBLE) END
