-- uses: reported_lines
WITH reported AS (
    SELECT period, geo, sum(reported_value)::DECIMAL(28, 6) AS expected
    FROM reported_lines
    WHERE metric = 'headcount'
    GROUP BY ALL
), counted AS (
    SELECT period, geo, count(*) AS actual
    FROM (SELECT DISTINCT period FROM reported)
    JOIN hr_employees ON last_day(period) BETWEEN hire_date AND coalesce(termination_date, DATE 'infinity')
    GROUP BY ALL
)
SELECT coalesce(a.period, e.period) AS period, coalesce(a.geo, e.geo) AS geo, actual, expected,
       (actual - expected)::DECIMAL(28, 6) AS diff, coalesce(diff = 0, false) AS passed
FROM counted a FULL JOIN reported e ON a.period = e.period AND a.geo IS NOT DISTINCT FROM e.geo
