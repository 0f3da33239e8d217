-- uses: unified_facts
SELECT period, geo, min(data_source) AS data_source,
       sum(if(is_closed_won, total_acv_usd, 0))::DECIMAL(28, 6) AS won_acv_usd,
       sum(if(is_closed_pending, total_acv_usd, 0))::DECIMAL(28, 6) AS pending_acv_usd,
       sum(total_acv_usd)::DECIMAL(28, 6) AS total_acv_usd,
       sum(nacv_usd)::DECIMAL(28, 6) AS nacv_usd, count(uoid) AS deal_count
FROM unified_facts
WHERE geo IS NOT NULL
GROUP BY period, geo
