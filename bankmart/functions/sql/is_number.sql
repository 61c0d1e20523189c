regexp_full_match($x, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
