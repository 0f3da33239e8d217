-- uses: won_facts
SELECT period, geo, sum(total_acv_usd)::DECIMAL(28, 6) AS total_acv_usd,
       sum(nacv_usd)::DECIMAL(28, 6) AS nacv_usd, count(uoid) AS deal_count
FROM won_facts
WHERE geo IS NOT NULL
GROUP BY period, geo
