-- uses: paying_customers, balance_months
SELECT m.period, p.ucid, p.arr AS prior_arr, coalesce(c.arr, 0) AS current_arr,
       least(current_arr / prior_arr, 1) AS grr, current_arr / prior_arr AS nrr
FROM balance_months m
JOIN paying_customers p ON p.period = m.period - INTERVAL 12 MONTH
LEFT JOIN paying_customers c ON c.period = m.period AND c.ucid = p.ucid
