-- uses: won_facts
SELECT period, geo,
       (row_number() OVER (PARTITION BY period, geo ORDER BY total_acv_usd DESC, uoid, ucid, account_name))::INT
           AS rank_no,
       uoid, ucid, account_name, total_acv_usd
FROM won_facts
QUALIFY rank_no <= 10
