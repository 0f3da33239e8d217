-- uses: reported_months
SELECT period, geo, department, count(*) FILTER (is_active) AS headcount,
       count(*) FILTER (NOT was_active) AS joiners, count(*) FILTER (NOT is_active) AS leavers
FROM (
    SELECT *, coalesce(termination_date, DATE 'infinity') AS last_day_employed,
           last_day(period) BETWEEN hire_date AND last_day_employed AS is_active,
           period - 1 BETWEEN hire_date AND last_day_employed AS was_active
    FROM hr_employees, reported_months
)
WHERE is_active OR was_active
GROUP BY period, geo, department
