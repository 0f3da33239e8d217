-- uses: live_backfill
WITH RECURSIVE walks(account_id, path, next) AS (
    SELECT account_id, [account_id], parent_account_id FROM crm_accounts
    UNION ALL
    SELECT w.account_id, list_append(path, next), a.parent_account_id
    FROM walks w
    JOIN crm_accounts a ON a.account_id = next AND NOT list_contains(path, next)
), roots AS (
    SELECT account_id, arg_max(
        if(list_contains(path, next), list_min(path[list_position(path, next):]), path[-1]), len(path)
    ) AS root_account_id
    FROM walks
    GROUP BY account_id
), won AS (
    SELECT account_id, total_acv_usd FROM live_backfill JOIN deals USING (opportunity_id) WHERE is_closed_won
)
SELECT root_account_id, root.account_name AS root_name, count(DISTINCT r.account_id) AS n_accounts,
       count(total_acv_usd) AS won_rows, coalesce(sum(total_acv_usd), 0)::DECIMAL(28, 6) AS won_acv_usd
FROM roots r
JOIN crm_accounts root ON root.account_id = root_account_id
LEFT JOIN won ON won.account_id = r.account_id
GROUP BY ALL
