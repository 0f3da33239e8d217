SELECT unnest(generate_series(DATE '2024-01-01', DATE '2026-05-01', INTERVAL 1 MONTH))::DATE AS period
