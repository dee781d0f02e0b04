lambda r: (r::VARCHAR::DECIMAL(30, 3) * 100)::DECIMAL(30, 1) || '%'
