-- uses: monthly_flash_facts, covered_months
SELECT as_of_upload, period, upload_id, count(row_no) AS n_rows,
       coalesce(sum(total_acv_usd) FILTER (is_closed_won), 0)::DECIMAL(28, 6) AS won_acv_usd
FROM (
    SELECT as_of_upload, period, max(upload_id) AS upload_id
    FROM (SELECT DISTINCT upload_id AS as_of_upload FROM flash_rows)
    JOIN covered_months ON upload_id <= as_of_upload
    GROUP BY as_of_upload, period
)
LEFT JOIN monthly_flash_facts USING (period, upload_id)
GROUP BY as_of_upload, period, upload_id
