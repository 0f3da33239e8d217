-- uses: check_acv_history, check_live_vs_flash, check_fx_coverage, check_arr_total, check_watchlist, check_retention, check_headcount
WITH judged(metric, passed) AS (
    SELECT 'acv_history', passed FROM check_acv_history WHERE period = DATE '2026-05-01'
    UNION ALL SELECT 'acv_live', passed FROM check_live_vs_flash
    UNION ALL SELECT 'acv_live', passed FROM check_fx_coverage WHERE period = DATE '2026-06-01'
    UNION ALL SELECT 'arr', passed FROM check_arr_total
    UNION ALL SELECT 'arr', passed FROM check_watchlist WHERE period = DATE '2026-05-01'
    UNION ALL SELECT 'retention', passed FROM check_retention WHERE period = DATE '2026-05-01'
    UNION ALL SELECT 'headcount', passed FROM check_headcount WHERE period = DATE '2026-05-01'
)
SELECT metric, count(passed) AS n_checks, count(*) FILTER (NOT passed) AS n_failed,
       coalesce(bool_and(passed), false) AS publishable
FROM unnest(['acv_history', 'acv_live', 'arr', 'retention', 'headcount']) metrics(metric)
LEFT JOIN judged USING (metric)
GROUP BY metric
