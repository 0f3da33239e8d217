-- uses: publish_gate, won_facts, retention_trend, headcount_monthly
WITH figures(figure, metric, computed_value) AS (
    SELECT 'closed_acv', 'acv_history', coalesce(sum(total_acv_usd), 0)::DOUBLE
    FROM won_facts WHERE period = DATE '2026-05-01'
    UNION ALL
    SELECT 'open_acv', 'acv_live', coalesce(sum(total_acv_usd), 0) FROM won_facts WHERE period = DATE '2026-06-01'
    UNION ALL
    SELECT 'arr', 'arr', coalesce(sum(arr), 0) FROM latest_arr_balances
    UNION ALL
    SELECT 'grr', 'retention', max(grr) FROM retention_trend WHERE period = DATE '2026-05-01'
    UNION ALL
    SELECT 'nrr', 'retention', max(nrr) FROM retention_trend WHERE period = DATE '2026-05-01'
    UNION ALL
    SELECT 'headcount', 'headcount', coalesce(sum(headcount), 0) FROM headcount_monthly WHERE period = DATE '2026-05-01'
)
SELECT figure, metric, computed_value, publishable AS published,
       if(publishable, computed_value, NULL) AS published_value, n_failed
FROM figures
JOIN publish_gate USING (metric)
