-- uses: customer_retention
SELECT period, count(*) AS n_customers, sum(r.prior_arr)::DECIMAL(28, 2) AS prior_arr,
       sum(least(current_arr, r.prior_arr)) / sum(r.prior_arr) AS grr,
       sum(current_arr) / sum(r.prior_arr) AS nrr, avg((current_arr > 0)::INT) AS logo_retention
FROM customer_retention r
GROUP BY period
