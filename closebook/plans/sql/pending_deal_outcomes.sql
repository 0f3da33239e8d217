-- uses: won_facts
SELECT upload_id, outcome, count(*) AS n_deals, sum(usd)::DECIMAL(28, 6) AS pending_acv_usd
FROM (
    SELECT *, CASE
        WHEN month < (SELECT min(period) FROM won_facts WHERE sfdc_opp_id = id) THEN 'won_later'
        WHEN id IN (SELECT sfdc_opp_id FROM won_facts) THEN 'won'
        WHEN id IN (SELECT sfdc_opp_id FROM unified_facts) THEN 'pending'
        ELSE 'dropped'
    END AS outcome
    FROM (
        SELECT upload_id, sfdc_opp_id AS id, sum(total_acv_usd) AS usd, min(period) AS month
        FROM monthly_flash_facts
        WHERE is_closed_pending AND sfdc_opp_id <> ''
        GROUP BY ALL
    )
)
GROUP BY upload_id, outcome
