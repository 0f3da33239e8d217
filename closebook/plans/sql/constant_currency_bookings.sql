-- uses: booked_deals, usable_rates
WITH totals AS (
    SELECT period, currency, sum(native_total)::DECIMAL(28, 2) AS native_total
    FROM booked_deals
    WHERE is_closed_won
    GROUP BY ALL
), tenths_of_cents AS (
    SELECT t.*, if(t.currency = 'USD', 1, c.rate) AS rate, if(t.currency = 'USD', 1, p.rate) AS prior_rate,
           (native_total * 1000000000)::HUGEINT // if(t.currency = 'USD', 1000000, c.millionths) AS actual_usd,
           (native_total * 1000000000)::HUGEINT // if(t.currency = 'USD', 1000000, p.millionths) AS constant_usd
    FROM totals t
    LEFT JOIN usable_rates c ON c.currency = t.currency AND c.start_date = period
    LEFT JOIN usable_rates p ON p.currency = t.currency AND p.start_date = period - INTERVAL 12 MONTH
)
SELECT *, (actual_usd - constant_usd)::DECIMAL(28, 2) AS fx_effect
FROM (
    SELECT period, currency, native_total, rate, prior_rate,
           round(COLUMNS('_usd$')::DECIMAL(30, 0) * 0.001, 2)::DECIMAL(28, 2)
    FROM tenths_of_cents
)
