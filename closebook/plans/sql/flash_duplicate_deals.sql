-- uses: flash_facts
SELECT
    upload_id, uoid, sum(copies)::BIGINT AS n_rows, count(*) AS n_versions,
    min(eom) AS first_eom, max(eom) AS last_eom,
    sum(copies * total_acv_usd)::DECIMAL(28, 6) AS total_acv_usd
FROM (SELECT * EXCLUDE (source_file, row_no), count(*) AS copies FROM flash_facts GROUP BY ALL)
WHERE uoid <> ''
GROUP BY upload_id, uoid
HAVING n_rows > 1
