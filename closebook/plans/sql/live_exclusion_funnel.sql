-- uses: deal_totals, deal_classification
SELECT period, CASE
    WHEN NOT (is_closed_won OR is_closed_pending) THEN 'not_closed'
    WHEN is_deleted THEN 'deleted'
    WHEN is_deleted IS NULL THEN 'no_delete_flag'
    WHEN close_date IS NULL THEN 'no_close_date'
    WHEN close_date > DATE '2026-08-31' THEN 'beyond_horizon'
    WHEN a.account_id IS NULL THEN 'no_account'
    ELSE 'booked'
END AS outcome, count(*) AS n_deals
FROM deal_totals d
JOIN deal_classification USING (opportunity_id)
LEFT JOIN crm_accounts a ON a.account_id = d.account_id
GROUP BY ALL
