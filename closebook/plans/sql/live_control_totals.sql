-- uses: live_facts
SELECT geo, count(DISTINCT uoid) AS deal_count, count(*) FILTER (is_closed_won) AS closed_won_deals,
       round(fsum(native / if(fx_rate = 0, 1, fx_rate))::DECIMAL(38, 6))::DECIMAL(28, 0) AS total_acv_usd
FROM live_facts
JOIN (
    SELECT opportunity_id, coalesce(list_sum(
        [*COLUMNS('^(alder|birch|ginkgo|hazel|ivy|juniper|nutmeg|olive)_|_acv$')]
    ), 0) AS native
    FROM deals
) USING (opportunity_id)
GROUP BY geo
