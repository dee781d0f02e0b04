lambda v: trim(regexp_replace(v, '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g'))
