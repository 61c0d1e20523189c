try_cast({{number_text($x)}} AS DECIMAL(10, 0))::DECIMAL(12, 2)
