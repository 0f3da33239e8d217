-- uses: approved_facts, period_locks
WITH approvals AS (
    SELECT * FROM finance_approvals
    QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY decided_at DESC, decision_id DESC) = 1
), overwrites AS (
    SELECT * FROM finance_overwrites
    QUALIFY row_number() OVER (PARTITION BY opportunity_id ORDER BY decided_at DESC, decision_id DESC) = 1
), fields AS (
    SELECT * FROM (
        SELECT opportunity_id, decision_id, 'total_acv_usd' AS field, approved_acv_usd
        FROM approvals WHERE approved_acv_usd IS NOT NULL
        UNION ALL BY NAME
        SELECT opportunity_id, decision_id, field,
               regexp_replace(written, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS wanted
        FROM (UNPIVOT overwrites ON geo, segment, fulfillment_channel, new_vs_existing INTO NAME field VALUE written)
        WHERE wanted <> ''
    ) ANTI JOIN (SELECT opportunity_id FROM overwrites WHERE excluded) USING (opportunity_id)
    UNION ALL BY NAME
    SELECT opportunity_id, decision_id, 'excluded' AS field FROM overwrites WHERE excluded
)
SELECT opportunity_id, field, l.period, decision_id, count(s.eom) AS n_rows, CASE
    WHEN field = 'excluded' THEN if(n_rows = 0, 'settled', 'differs')
    WHEN n_rows = 0 THEN 'missing'
    WHEN abs(sum(s.total_acv_usd) - any_value(approved_acv_usd)) <= 0.01 THEN 'settled'
    WHEN n_rows = count(*) FILTER (wanted = CASE field
        WHEN 'geo' THEN s.geo WHEN 'segment' THEN s.segment
        WHEN 'fulfillment_channel' THEN s.fulfillment_channel ELSE s.new_vs_existing END) THEN 'settled'
    ELSE 'differs' END AS status
FROM fields
JOIN crm_opportunities d USING (opportunity_id)
JOIN period_locks l ON l.period = date_trunc('month', d.close_date) AND l.upload_id IS NOT NULL
LEFT JOIN approved_facts s ON s.period = l.period AND s.sfdc_opp_id = nullif(d.sfdc_opp_id, '')
GROUP BY opportunity_id, field, l.period, decision_id
