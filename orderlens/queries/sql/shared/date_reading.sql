lambda cell: apply(apply([cell], {{squish}}), lambda d: CASE
    WHEN d LIKE '%0000%' THEN NULL
    WHEN regexp_full_match(d, '\d\d? [A-Za-z]{3} \d{4}')
        THEN {layout: 'D Mon YYYY', day: try_strptime(d, '%d %b %Y')::DATE}
    WHEN regexp_full_match(d, '\d\d?/\d\d?/\d{4}') AND slashed_day_first
        THEN {layout: 'D/M/YYYY', day: try_strptime(d, '%d/%m/%Y')::DATE}
    WHEN regexp_full_match(d, '\d\d?/\d\d?/\d{4}') THEN {layout: 'M/D/YYYY', day: try_strptime(d, '%m/%d/%Y')::DATE}
    WHEN regexp_full_match(d, '\d\d?-\d\d?-\d{4}') THEN {layout: 'D-M-YYYY', day: try_strptime(d, '%d-%m-%Y')::DATE}
    WHEN regexp_full_match(d, '\d{4}-\d\d?-\d\d?') THEN {layout: 'YYYY-M-D', day: try_strptime(d, '%Y-%m-%d')::DATE}
END)[1]
