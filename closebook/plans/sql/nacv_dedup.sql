SELECT opportunity_id, max(nacv) AS nacv, max(uplift) AS uplift, count(*) AS n_rows
FROM crm_nacv
WHERE period_number = 1 AND opportunity_id IS NOT NULL
GROUP BY opportunity_id
