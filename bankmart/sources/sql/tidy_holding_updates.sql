SELECT raw.update_id, raw.delivered_at, * EXCLUDE (raw)
FROM {{tidy_holding_rows(FROM holding_updates)}}
