-- uses: deals, nacv_dedup
SELECT
    opportunity_id,
    lower(rtrim(coalesce(stage, ''), ' ')) IN ('closed won', 'stage 5 - closed won') AS is_closed_won,
    lower(rtrim(coalesce(stage, ''), ' ')) IN ('stage 4 - closed pending', '6 - closed/pending')
        AS is_closed_pending,
    if(lower(rtrim(tier, ' ')) IN ('tier 1', 'tier 2'), 'Enterprise', 'Non-Enterprise') AS enterprise_flag,
    if(uplift > 0 AND (coalesce(nacv, 0) = 0 OR nacv = uplift), 'CPI', 'Core') AS segment,
    if(via_reseller, 'Solex', if(contains(lower(lead_source), 'artner'), 'Partner', 'Direct'))
        AS fulfillment_channel,
    if(lower(rtrim(deal_type, ' ')) = 'new business', 'New', 'Existing') AS new_vs_existing
FROM deals
LEFT JOIN crm_accounts USING (account_id)
LEFT JOIN nacv_dedup USING (opportunity_id)
