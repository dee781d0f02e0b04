lambda t: array_to_string(
    [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(
        apply([t], {{squish}})[1], '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+|^$')],
    '')
