-- uses: approved_facts
SELECT upload_id, source_file, row_no, period, uoid, total_acv_usd, count(*)::INT AS hits
FROM (
    SELECT *, sum(total_acv_usd) OVER (PARTITION BY period ORDER BY source_file, row_no) AS reached,
           sum(total_acv_usd) OVER (PARTITION BY period) AS total
    FROM approved_facts
    WHERE is_closed_won AND total_acv_usd > 0
)
JOIN range(1, 50, 2) points(k) ON (reached - total_acv_usd) * 50 < total * k AND total * k <= reached * 50
GROUP BY ALL
