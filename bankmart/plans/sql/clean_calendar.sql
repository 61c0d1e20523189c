WITH holdings AS {{clean_holdings}}
SELECT * FROM {{calendar_of(FROM holdings)}}
