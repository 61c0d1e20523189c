CASE
    WHEN lower($x) NOT IN ('nan', 'undefined', 'unknown', 'error', 'other', '???', '-9999', '999999999')
    THEN $x
END
