-- uses: covered_months
SELECT period, if(max(upload_id) IS NULL, 'live', 'flash') AS data_source, max(upload_id) AS upload_id
FROM (
    SELECT unnest(generate_series(
        least(min(period), DATE '2026-06-01'), greatest(max(period), DATE '2026-06-01'), INTERVAL 1 MONTH
    ))::DATE AS period
    FROM covered_months
)
LEFT JOIN covered_months USING (period)
GROUP BY period
