SELECT
    raw_text,
    count(*) AS cell_count,
    {{whole_amount(raw_text)}} AS whole_amount,
    {{tidy_amount(raw_text)}} AS tidy_amount
FROM (SELECT unnest([total_account_balance, total_liabilities, income]) AS raw_text FROM customer_products)
WHERE raw_text IS NOT NULL
GROUP BY raw_text
