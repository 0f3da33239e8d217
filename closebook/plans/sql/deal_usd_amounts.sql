-- uses: deal_totals, nacv_dedup
-- DuckDB divides decimals as doubles, so cents are divided by millionths as integers instead.
WITH native AS (
    SELECT opportunity_id, d.currency AS native_currency, coalesce(rate, 1) AS fx_rate,
           (coalesce(nullif(rate, 0), 1)::DECIMAL(38, 6) * 1000000)::HUGEINT AS millionths,
           nacv AS nacv_usd, uplift AS nacv_uplift_usd, native_total AS total_acv_usd,
           COLUMNS('_(sl|cpi|acv)$')
    FROM deal_totals d
    LEFT JOIN nacv_dedup USING (opportunity_id)
    LEFT JOIN fx_rates r ON r.currency = d.currency AND r.start_date = d.period
), tenths_of_cents AS (
    SELECT opportunity_id, native_currency, fx_rate,
           (coalesce(COLUMNS('_(usd|sl|cpi|acv)$'), 0)::DECIMAL(38, 2) * 1000000000)::HUGEINT // millionths
    FROM native
)
SELECT opportunity_id, native_currency, fx_rate,
       round(COLUMNS('_(usd|sl|cpi|acv)$')::DECIMAL(30, 0) * 0.001, 2)::DECIMAL(18, 6)
FROM tenths_of_cents
