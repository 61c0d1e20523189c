((20250228 + 100000000 - strftime($x, '%Y%m%d')::BIGINT) // 10000 - 10000)::INTEGER
