-- uses: latest_arr_balances
SELECT geo, product, balance_date, count(*) AS n_rows, count(DISTINCT ucid) AS n_customers,
       coalesce(sum(arr), 0)::DECIMAL(28, 2) AS arr
FROM latest_arr_balances
GROUP BY geo, product, balance_date
