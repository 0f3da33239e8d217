-- uses: flash_facts
SELECT
    upload_id, source_file, max(uploaded_on) AS cutoff,
    count(*) AS rows_in, count(f.eom) AS rows_out,
    count(*) FILTER (is_closed_won) AS won_rows,
    count(*) FILTER (is_closed_pending) AS pending_rows,
    list_sort(list_distinct(list(f.eom))) AS periods
FROM flash_rows r
LEFT JOIN flash_facts f USING (upload_id, source_file, row_no)
GROUP BY upload_id, source_file
