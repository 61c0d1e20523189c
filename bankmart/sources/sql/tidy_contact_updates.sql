SELECT raw.update_id, raw.delivered_at, * EXCLUDE (raw)
FROM {{tidy_contact_rows(FROM contact_updates)}}
