-- uses: monthly_flash_facts, covered_months
WITH steps AS (
    SELECT n.upload_id, n.period, max(o.upload_id) AS previous_upload_id
    FROM covered_months n
    JOIN covered_months o ON o.period = n.period AND o.upload_id < n.upload_id
    GROUP BY ALL
), sums AS (
    SELECT s.upload_id, s.period, nullif(sfdc_opp_id, '') AS sfdc_opp_id, previous_upload_id,
           (sum(total_acv_usd) FILTER (f.upload_id <> s.upload_id))::DECIMAL(28, 6) AS old_usd,
           (sum(total_acv_usd) FILTER (f.upload_id = s.upload_id))::DECIMAL(28, 6) AS new_usd
    FROM steps s
    JOIN monthly_flash_facts f
        ON f.period = s.period AND f.upload_id IN (s.upload_id, previous_upload_id) AND is_closed_won
    GROUP BY ALL
)
SELECT *, (coalesce(new_usd, 0) - coalesce(old_usd, 0))::DECIMAL(28, 6) AS diff,
       CASE WHEN old_usd IS NULL THEN 'added' WHEN new_usd IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type
FROM sums
WHERE old_usd IS DISTINCT FROM new_usd
