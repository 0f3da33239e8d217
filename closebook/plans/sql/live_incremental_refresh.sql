-- uses: stream_opportunity_upsert as deals, live_backfill
SELECT * FROM live_backfill
