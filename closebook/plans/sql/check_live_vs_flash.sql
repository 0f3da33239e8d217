-- uses: approved_facts, live_backfill
SELECT period, geo,
       (sum(total_acv_usd) FILTER (data_source = 'live'))::DECIMAL(28, 6) AS actual,
       (sum(total_acv_usd) FILTER (data_source = 'flash'))::DECIMAL(28, 6) AS expected,
       (actual - expected)::DECIMAL(28, 6) AS diff, coalesce(abs(diff) * 1000 <= abs(expected), false) AS passed
FROM (FROM approved_facts UNION ALL BY NAME FROM live_backfill)
WHERE is_closed_won AND period = (SELECT max(period) FROM covered_months)
GROUP BY period, geo
