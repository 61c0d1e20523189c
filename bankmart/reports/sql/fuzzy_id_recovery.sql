SELECT
    match_name, lost.date_of_birth,
    count(DISTINCT customer_id) AS candidate_ids, min(customer_id) AS recovered_id
FROM (SELECT * EXCLUDE (recovered_id) FROM {{recover_customer_ids}} WHERE recovered_id IS NULL) AS lost
LEFT JOIN (
    SELECT DISTINCT upper(customer_name) AS known_name, date_of_birth, customer_id FROM {{tidy_holdings}}
) AS known
    ON known.date_of_birth = lost.date_of_birth
    -- DuckDB's levenshtein counts bytes, so every single edit of code points is tried instead.
    AND CASE WHEN abs(length(known_name) - length(match_name)) <= 1 THEN list_bool_or([
        match_name[:i - 1] = known_name[:i - 1] AND (
            match_name[i + 1:] IN (known_name[i + 1:], known_name[i:]) OR match_name[i:] = known_name[i + 1:]
        )
        FOR i IN range(1, length(match_name) + 2)
    ]) END
GROUP BY ALL
