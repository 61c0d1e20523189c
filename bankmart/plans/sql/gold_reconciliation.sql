WITH silver AS (
    SELECT
        unnest(['holdings', 'dated_holdings', 'customers', 'assets']) AS measure,
        unnest([
            count(*), count(acquisition_date), count(DISTINCT customer_id),
            sum(total_account_balance)
        ]) AS total
    FROM {{silver_customer_products}}
    UNION ALL
    SELECT
        unnest(['contacts', 'dated_contacts', 'clicks']),
        unnest([count(*), count(sent_date), count(*) FILTER (click_status = 'yes')])
    FROM {{silver_campaign_interactions}}
    UNION ALL
    SELECT 'budget', sum(budget) FROM {{silver_campaigns}}
), gold AS (
    SELECT
        unnest(['customers', 'assets']) AS measure, unnest([count(*), sum(total_assets)]) AS total
    FROM {{dim_customer}}
    UNION ALL
    SELECT unnest(['holdings', 'dated_holdings']), unnest([count(*), count(acquisition_date_key)])
    FROM {{fact_product_acquisition}}
    UNION ALL
    SELECT
        unnest(['contacts', 'dated_contacts', 'clicks']),
        unnest([count(*), count(sent_date_key), count(*) FILTER (click_status = 'Yes')])
    FROM {{fact_campaign_interaction}}
    UNION ALL
    SELECT 'budget', sum(budget) FROM {{dim_campaign}}
)
SELECT
    measure,
    coalesce(silver.total, 0)::DECIMAL(28, 2) AS source_total,
    coalesce(gold.total, 0)::DECIMAL(28, 2) AS target_total,
    (target_total - source_total)::DECIMAL(28, 2) AS difference
FROM silver JOIN gold USING (measure)
