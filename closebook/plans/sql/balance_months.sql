SELECT DISTINCT date_trunc('month', balance_date)::DATE AS period FROM arr_balances
