-- uses: live_backfill
SELECT * EXCLUDE (period) FROM live_backfill WHERE period = DATE '2026-06-01'
