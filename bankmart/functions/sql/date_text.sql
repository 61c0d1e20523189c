CASE
    WHEN NOT contains($x, '0000') AND regexp_full_match(
        trim($x, ' '), '\d{4}[-/]\d\d?[-/]\d\d?|\d\d?[-/]\d\d?[-/]\d{4}( \d\d?:\d\d)?'
    )
    THEN trim($x, ' ')
END
