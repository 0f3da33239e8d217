-- uses: approved_facts
SELECT period, geo, upload_id, count(*) AS n_rows, sum(total_acv_usd)::DECIMAL(28, 6) AS total_acv_usd
FROM approved_facts
WHERE is_closed_won
GROUP BY period, geo, upload_id
