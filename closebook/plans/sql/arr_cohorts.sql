-- uses: paying_customers, balance_months
SELECT cohort, m.period, date_diff('month', cohort, m.period)::INT AS age_months,
       count(*) FILTER (c.period = m.period) AS n_customers,
       sum(if(c.period = m.period, c.arr, 0))::DECIMAL(28, 2) AS arr,
       sum(if(c.period = m.period, c.arr, 0)) / sum(if(c.period = cohort, c.arr, 0)) AS arr_index
FROM paying_customers c
JOIN balance_months m ON m.period >= cohort
GROUP BY cohort, m.period
