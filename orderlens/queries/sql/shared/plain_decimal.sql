lambda p: regexp_replace(p::VARCHAR::DECIMAL(38, 20)::VARCHAR, '\.?0*$', '')
