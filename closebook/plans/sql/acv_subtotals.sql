-- uses: won_facts
SELECT period, grouping(geo, enterprise_flag, segment, fulfillment_channel)::INT AS rolled_up,
       geo, enterprise_flag, segment, fulfillment_channel, count(*) AS n_rows,
       count(DISTINCT nullif(ucid, '')) AS n_customers, sum(total_acv_usd)::DECIMAL(28, 6) AS total_acv_usd
FROM won_facts
GROUP BY period, CUBE (geo, enterprise_flag, segment, fulfillment_channel)
