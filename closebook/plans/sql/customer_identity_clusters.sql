-- uses: account_names
WITH RECURSIVE links(a, b) AS (
    SELECT x.account_id, y.account_id FROM account_names x JOIN account_names y USING (name_key)
    UNION ALL
    SELECT x.account_id, y.account_id FROM crm_accounts x JOIN crm_accounts y USING (ucid) WHERE ucid <> ''
), reached(account_id, other) AS (
    SELECT account_id, account_id FROM crm_accounts
    UNION
    SELECT account_id, b FROM reached JOIN links ON a = other
)
SELECT account_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY account_id
