SELECT * FROM arr_balances WHERE balance_date = (SELECT max(balance_date) FROM arr_balances)
