-- uses: approved_facts, reported_lines
SELECT coalesce(a.period, e.period) AS period, coalesce(a.geo, e.geo) AS geo, actual, expected,
       (actual - expected)::DECIMAL(28, 6) AS diff, coalesce(abs(diff) * 1000 <= abs(expected), false) AS passed
FROM (
    SELECT period, geo, sum(total_acv_usd)::DECIMAL(28, 6) AS actual
    FROM approved_facts WHERE is_closed_won GROUP BY ALL
) a
FULL JOIN (
    SELECT period, geo, sum(reported_value)::DECIMAL(28, 6) AS expected
    FROM reported_lines WHERE metric = 'acv' GROUP BY ALL
) e ON a.period = e.period AND a.geo IS NOT DISTINCT FROM e.geo
