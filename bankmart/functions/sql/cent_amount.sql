try_cast({{number_text($x)}} AS DECIMAL(12, 2))
