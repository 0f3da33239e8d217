WITH RECURSIVE walks(path, next) AS (
    SELECT [employee_id], manager_id
    FROM hr_employees
    WHERE DATE '2026-05-31' BETWEEN hire_date AND coalesce(termination_date, DATE 'infinity')
    UNION ALL
    SELECT list_append(path, next), manager_id
    FROM walks
    JOIN hr_employees ON employee_id = next AND NOT list_contains(path, next)
)
SELECT path[-1] AS employee_id, count(*) FILTER (len(path) = 2) AS direct_reports,
       count(*) AS total_reports, (max(len(path)) - 1)::INT AS depth
FROM walks
WHERE len(path) > 1
GROUP BY ALL
