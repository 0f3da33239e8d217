-- uses: won_facts, sm_expense_monthly, headcount_monthly
WITH monthly AS (
    SELECT period,
           (SELECT coalesce(sum(total_acv_usd), 0) FROM won_facts WHERE period = m.period)::DECIMAL(28, 6)
               AS won_acv_usd,
           (SELECT coalesce(sum(expense_usd), 0) FROM sm_expense_monthly WHERE period = m.period)::DECIMAL(28, 2)
               AS sm_expense_usd,
           (SELECT coalesce(sum(headcount), 0) FROM headcount_monthly JOIN department_levels USING (department)
            WHERE period = m.period AND level = 'Sales & Marketing')::BIGINT AS sm_headcount
    FROM reported_months m
)
SELECT *, if(sm_expense_usd > 0, won_acv_usd / sm_expense_usd, NULL) AS acv_per_dollar,
       if(sm_headcount > 0, won_acv_usd / sm_headcount, NULL) AS acv_per_head,
       if(period >= DATE '2024-12-01' AND sum(sm_expense_usd) OVER last_year > 0,
          sum(won_acv_usd) OVER last_year / sum(sm_expense_usd) OVER last_year, NULL) AS ttm_acv_per_dollar
FROM monthly
WINDOW last_year AS (ORDER BY period ROWS 11 PRECEDING)
