-- uses: flash_facts
SELECT upload_id, unnest(generate_series(
    date_trunc('month', min(eom)), date_trunc('month', max(eom)), INTERVAL 1 MONTH
))::DATE AS period
FROM flash_facts
GROUP BY upload_id
