-- uses: flash_facts
SELECT
    upload_id, source_file, row_no,
    CASE
        WHEN r.all_text = '' THEN 'blank'
        WHEN coalesce(c.stage, '') NOT IN (
            'Closed Won', 'Stage 5 - Closed Won', 'Stage 4 - Closed Pending', '6 - Closed/Pending'
        ) THEN 'not_closed'
        WHEN c.eom IS NULL THEN 'bad_eom'
        ELSE 'after_cutoff'
    END AS reason,
    r.uoid AS raw_uoid, r.stage AS raw_stage, r.eom AS raw_eom, c.total_acv_usd
FROM (
    SELECT *, concat(*COLUMNS(* EXCLUDE (upload_id, source_file, row_no, uploaded_on))) AS all_text
    FROM flash_rows
) r
JOIN flash_cell_cleansing c USING (upload_id, source_file, row_no)
ANTI JOIN flash_facts USING (upload_id, source_file, row_no)
