-- uses: customer_monthly_arr, reported_lines
SELECT ucid, period, max(arr)::DECIMAL(28, 6) AS actual, max(reported_value)::DECIMAL(28, 6) AS expected,
       (actual - expected)::DECIMAL(28, 6) AS diff, coalesce(diff = 0, false) AS passed
FROM reported_lines
LEFT JOIN customer_monthly_arr USING (ucid, period)
WHERE metric = 'watch_arr' AND ucid IS NOT NULL
GROUP BY ucid, period
