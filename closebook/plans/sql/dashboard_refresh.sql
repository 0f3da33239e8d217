-- uses: sales_efficiency, retention_trend
SELECT period, coalesce(data_source, 'live') AS acv_source, won_acv_usd,
       (SELECT sum(coalesce(arr, 0)) FROM month_end_balances WHERE period = e.period)::DECIMAL(28, 2) AS arr,
       (SELECT count(*) FROM paying_customers WHERE period = e.period) AS n_customers, grr, nrr,
       (SELECT coalesce(sum(headcount), 0) FROM headcount_monthly WHERE period = e.period)::BIGINT AS headcount,
       sm_expense_usd, acv_per_dollar
FROM sales_efficiency e
LEFT JOIN period_locks USING (period)
LEFT JOIN retention_trend USING (period)
