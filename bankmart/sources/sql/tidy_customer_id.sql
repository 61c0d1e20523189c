CASE WHEN regexp_full_match(upper(trim($x, ' ')), 'C[0-9]{9}') THEN upper(trim($x, ' ')) END
