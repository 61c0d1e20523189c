-- The manual corrections to the campaign list.
FROM (VALUES
    ('CC2025', DATE '2025-01-05', NULL, NULL),
    ('SAV2025', DATE '2024-12-25', NULL, NULL),
    ('UPG2025', NULL, 57839.00, 'app, sms')
) AS patches (campaign_id, new_launch_date, new_budget, new_channel)
