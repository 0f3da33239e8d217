-- uses: month_end_balances, balance_months
WITH dense AS (
    SELECT m.period, geo, product, coalesce(sum(arr) FILTER (b.period = m.period), 0)::DECIMAL(28, 2) AS arr
    FROM (SELECT period, geo, product, sum(arr) AS arr FROM month_end_balances GROUP BY ALL) b, balance_months m
    GROUP BY ALL
)
SELECT d.*, (d.arr - m.arr)::DECIMAL(28, 2) AS month_change, (d.arr - y.arr)::DECIMAL(28, 2) AS year_change,
       if(y.arr > 0, (d.arr - y.arr) / y.arr, NULL) AS year_growth
FROM dense d
LEFT JOIN dense m ON m.period = d.period - INTERVAL 1 MONTH
    AND m.geo IS NOT DISTINCT FROM d.geo AND m.product IS NOT DISTINCT FROM d.product
LEFT JOIN dense y ON y.period = d.period - INTERVAL 12 MONTH
    AND y.geo IS NOT DISTINCT FROM d.geo AND y.product IS NOT DISTINCT FROM d.product
