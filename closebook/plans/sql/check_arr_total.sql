-- uses: latest_arr_balances, reported_lines
SELECT *, (actual - expected)::DECIMAL(28, 6) AS diff, coalesce(abs(diff) * 1000 <= abs(expected), false) AS passed
FROM (
    SELECT *, (
        SELECT sum(reported_value)
        FROM reported_lines
        WHERE metric = 'arr' AND period = date_trunc('month', balance_date)
    )::DECIMAL(28, 6) AS expected
    FROM (SELECT max(balance_date) AS balance_date, sum(arr)::DECIMAL(28, 6) AS actual FROM latest_arr_balances)
)
