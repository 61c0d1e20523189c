nullif({{without_junk(trim($x, ' '))}}, '')
