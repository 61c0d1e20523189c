FROM {{tidy_contact_rows(FROM campaign_interactions)}}
