-- uses: customer_monthly_arr
SELECT *, min(period) OVER (PARTITION BY ucid) AS cohort FROM customer_monthly_arr WHERE arr > 0
