-- uses: booked_deals
SELECT d.currency, period, n_deals, native_total, count(loaded_at) AS n_rates,
       CASE n_rates WHEN 0 THEN 'missing' WHEN 1 THEN if(min(rate) > 0, 'ok', 'unusable') ELSE 'duplicate' END
           AS status,
       status = 'ok' AS passed
FROM (
    SELECT currency, period, count(*) AS n_deals, sum(native_total)::DECIMAL(28, 2) AS native_total
    FROM booked_deals
    WHERE currency IS DISTINCT FROM 'USD'
    GROUP BY currency, period
) d
LEFT JOIN fx_rates r ON r.currency = d.currency AND start_date = period
GROUP BY d.currency, period, n_deals, native_total
