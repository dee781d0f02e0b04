coalesce(nullif(array_to_string(fired, '; '), ''), 'OK')
