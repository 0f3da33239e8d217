-- uses: approved_facts, live_backfill
SELECT * EXCLUDE (source_file, row_no) FROM approved_facts
UNION ALL BY NAME
SELECT * EXCLUDE (opportunity_id) FROM live_backfill ANTI JOIN covered_months USING (period)
