-- uses: won_facts
SELECT period, geo, new_vs_existing, sum(total_acv_usd)::DECIMAL(28, 6) AS total_acv_usd
FROM won_facts
WHERE geo IS NOT NULL AND new_vs_existing IS NOT NULL
GROUP BY ALL
