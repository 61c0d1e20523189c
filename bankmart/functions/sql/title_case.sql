CASE WHEN $x = '' THEN '' ELSE list_aggregate(
    [upper(word[1]) || word[2:] FOR word IN regexp_extract_all(lower($x), '[^ ,-]+|[ ,-]')],
    'string_agg', ''
) END
