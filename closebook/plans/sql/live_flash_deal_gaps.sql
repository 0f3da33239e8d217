-- uses: approved_facts, live_backfill
WITH flash AS (
    SELECT period, coalesce(sfdc_opp_id, '') AS id, sum(total_acv_usd) AS usd, count(*) AS n, min(geo) AS geo
    FROM approved_facts
    WHERE is_closed_won
    GROUP BY period, id
), live AS (
    SELECT period, coalesce(sfdc_opp_id, '') AS id, sum(total_acv_usd) AS usd, count(*) AS n, min(geo) AS geo
    FROM live_backfill SEMI JOIN covered_months USING (period)
    WHERE is_closed_won
    GROUP BY period, id
)
SELECT period, nullif(id, '') AS sfdc_opp_id,
       flash.usd::DECIMAL(28, 6) AS flash_usd, live.usd::DECIMAL(28, 6) AS live_usd,
       (coalesce(live.usd, 0) - coalesce(flash.usd, 0))::DECIMAL(28, 6) AS diff,
       CASE
           WHEN live.n IS NULL THEN 'flash_only'
           WHEN flash.n IS NULL THEN 'live_only'
           WHEN live.n <> flash.n THEN 'row_count'
           WHEN live.geo IS DISTINCT FROM flash.geo THEN 'geo'
           WHEN abs(diff) > 0.01 THEN 'amount'
           ELSE 'match'
       END AS gap
FROM flash FULL JOIN live USING (period, id)
