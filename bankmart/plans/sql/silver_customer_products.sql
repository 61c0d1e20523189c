FROM {{filled_holdings}}
LEFT JOIN {{product_catalogue}} USING (product_id)
WHERE coalesce(total_account_balance, 0) <> -9999
    AND coalesce(total_liabilities, 0) NOT IN (-9999, 999999999)
