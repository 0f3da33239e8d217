-- uses: booked_deals
SELECT opportunity_id, uoid, close_date, currency, nacv, native_total,
       (coalesce(nacv, 0) - native_total)::DECIMAL(28, 2) AS diff,
       if(n_rows IS NULL, 'no_schedule', if(nacv <> 0, 'differs', 'zero_nacv')) AS problem
FROM booked_deals
LEFT JOIN nacv_dedup USING (opportunity_id)
WHERE diff <> 0
