-- uses: paying_customers, balance_months
WITH changes AS (
    SELECT m.period, min(cohort) < m.period AS is_known,
           sum(if(c.period < m.period, arr, 0)) AS opening, sum(if(c.period = m.period, arr, 0)) AS closing
    FROM balance_months m
    LEFT JOIN paying_customers c ON c.period BETWEEN m.period - INTERVAL 1 MONTH AND m.period
    WHERE m.period - INTERVAL 1 MONTH IN (FROM balance_months)
    GROUP BY m.period, ucid
), sums AS (
    SELECT period, sum(opening) AS opening_arr,
           sum(if(opening = 0 AND NOT is_known, closing, 0)) AS new_arr,
           sum(if(opening = 0 AND is_known, closing, 0)) AS returning_arr,
           sum(if(opening > 0, greatest(closing - opening, 0), 0)) AS expansion_arr,
           sum(if(closing > 0, least(closing - opening, 0), 0)) AS contraction_arr,
           sum(if(closing = 0, -opening, 0)) AS churn_arr,
           sum(closing) AS closing_arr
    FROM changes
    GROUP BY period
)
SELECT period, COLUMNS('_arr$')::DECIMAL(28, 2) FROM sums
