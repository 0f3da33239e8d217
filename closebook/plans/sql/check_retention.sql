-- uses: customer_retention, reported_lines
WITH reported AS (
    SELECT period, ucid, metric AS measure, max(reported_value)::DOUBLE AS expected
    FROM reported_lines
    WHERE metric IN ('grr', 'nrr') AND ucid IS NOT NULL
    GROUP BY ALL
), computed AS (
    UNPIVOT (FROM customer_retention SEMI JOIN reported USING (period)) ON grr, nrr INTO NAME measure VALUE actual
)
SELECT period, ucid, measure, actual, expected,
       coalesce(abs(actual - expected) <= 0.001 * abs(expected), false) AS passed
FROM computed FULL JOIN reported USING (period, ucid, measure)
