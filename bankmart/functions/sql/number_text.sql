CASE WHEN {{is_number(replace(trim($x, ' '), ',', ''))}} THEN replace(trim($x, ' '), ',', '') END
