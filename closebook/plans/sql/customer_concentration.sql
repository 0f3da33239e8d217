-- uses: won_facts
SELECT ucid, acv_usd, row_number() OVER ranking AS rank_no, acv_usd / sum(acv_usd) OVER () AS acv_share,
       sum(acv_usd) OVER ranking / sum(acv_usd) OVER () AS cumulative_share
FROM (
    SELECT ucid, sum(total_acv_usd)::DECIMAL(28, 6) AS acv_usd
    FROM won_facts
    WHERE ucid <> '' AND period BETWEEN DATE '2025-06-01' AND DATE '2026-05-01'
    GROUP BY ucid
)
WHERE acv_usd > 0
WINDOW ranking AS (ORDER BY acv_usd DESC, ucid)
