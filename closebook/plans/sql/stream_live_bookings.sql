-- uses: stream_opportunity_upsert as deals, live_facts
SELECT geo, count(*) FILTER (is_closed_won) AS won_rows, count(*) FILTER (is_closed_pending) AS pending_rows,
       sum(if(is_closed_won, total_acv_usd, 0))::DECIMAL(28, 6) AS won_acv_usd,
       sum(if(is_closed_pending, total_acv_usd, 0))::DECIMAL(28, 6) AS pending_acv_usd
FROM live_facts
GROUP BY geo
