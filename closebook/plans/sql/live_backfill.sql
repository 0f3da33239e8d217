-- uses: booked_deals, deal_usd_amounts
SELECT period, ucid, account_name, uoid, sfdc_opp_id, last_day(close_date) AS eom, close_date, geo,
       tier, enterprise_flag, segment, fulfillment_channel, new_vs_existing, deal_type, stage,
       is_closed_won, is_closed_pending, 'live' AS data_source, usd.*
FROM booked_deals
JOIN deal_usd_amounts usd USING (opportunity_id)
