-- uses: deal_totals, deal_classification
SELECT *
FROM deal_totals
JOIN deal_classification USING (opportunity_id)
JOIN crm_accounts USING (account_id)
WHERE (is_closed_won OR is_closed_pending) AND NOT is_deleted AND close_date <= DATE '2026-08-31'
