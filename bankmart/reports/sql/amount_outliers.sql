WITH amounts AS (
    SELECT customer_id, product_id, column_name, amount
    FROM {{clean_holdings}}
    UNPIVOT (amount FOR column_name IN (total_account_balance, total_liabilities, income))
), quartiles AS (
    SELECT
        product_id, column_name,
        min(amount) FILTER (share >= 0.25) AS q1, min(amount) FILTER (share >= 0.75) AS q3
    FROM (
        SELECT *, cume_dist() OVER (PARTITION BY product_id, column_name ORDER BY amount) AS share
        FROM amounts
    )
    GROUP BY product_id, column_name
)
SELECT
    amounts.*,
    (q1 - 3 * (q3 - q1))::DECIMAL(18, 2) AS lower_limit,
    (q3 + 3 * (q3 - q1))::DECIMAL(18, 2) AS upper_limit
FROM amounts JOIN quartiles USING (product_id, column_name)
WHERE amount < lower_limit OR amount > upper_limit
