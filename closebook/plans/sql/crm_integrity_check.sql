WITH faults(check_name, failed) AS (
    SELECT 'deal_without_account', NOT EXISTS (FROM crm_accounts a WHERE a.account_id = d.account_id)
    FROM crm_opportunities d
    UNION ALL
    SELECT 'deal_without_close_date', close_date IS NULL FROM crm_opportunities
    UNION ALL
    SELECT 'deal_without_delete_flag', is_deleted IS NULL FROM crm_opportunities
    UNION ALL
    SELECT 'deal_shares_uoid', count(uoid) OVER (PARTITION BY uoid) > 1 FROM crm_opportunities
    UNION ALL
    SELECT 'deal_without_nacv',
           NOT EXISTS (FROM crm_nacv n WHERE n.opportunity_id = d.opportunity_id AND period_number = 1)
    FROM crm_opportunities d
    UNION ALL
    SELECT 'account_without_geo', geo IS NULL FROM crm_accounts
    UNION ALL
    SELECT 'account_shares_ucid', count(ucid) OVER (PARTITION BY ucid) > 1 FROM crm_accounts
    UNION ALL
    SELECT 'nacv_without_deal',
           NOT EXISTS (FROM crm_opportunities d WHERE d.opportunity_id = n.opportunity_id)
    FROM crm_nacv n
)
SELECT check_name, count(failed) AS n_checked, count(*) FILTER (failed) AS n_failed
FROM unnest([
    'deal_without_account', 'deal_without_close_date', 'deal_without_delete_flag',
    'deal_shares_uoid', 'deal_without_nacv', 'account_without_geo', 'account_shares_ucid',
    'nacv_without_deal'
]) checks(check_name)
LEFT JOIN faults USING (check_name)
GROUP BY check_name
