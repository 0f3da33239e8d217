SELECT currency, start_date, rate, (rate::DECIMAL(38, 6) * 1000000)::HUGEINT AS millionths
FROM fx_rates
WHERE rate > 0 AND start_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY currency, start_date ORDER BY loaded_at DESC, rate DESC) = 1
