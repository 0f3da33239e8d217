SELECT *, date_trunc('month', balance_date)::DATE AS period
FROM arr_balances
QUALIFY balance_date = max(balance_date) OVER (PARTITION BY period)
