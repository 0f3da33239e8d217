-- uses: live_backfill, usable_rates
SELECT opportunity_id, d.currency, close_date, reported_usd, start_date AS rate_date, rate AS as_of_rate,
       round(((native_total * 1000000000)::HUGEINT // millionths)::DECIMAL(30, 0) * 0.001, 2)::DECIMAL(28, 6)
           AS revalued_usd,
       (reported_usd - revalued_usd)::DECIMAL(28, 6) AS diff
FROM booked_deals d
JOIN (
    SELECT opportunity_id, sum(total_acv_usd)::DECIMAL(28, 6) AS reported_usd FROM live_backfill GROUP BY ALL
) USING (opportunity_id)
ASOF LEFT JOIN usable_rates r ON r.currency = d.currency AND close_date >= start_date
WHERE d.currency <> 'USD'
