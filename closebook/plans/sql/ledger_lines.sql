SELECT DISTINCT * REPLACE (coalesce(amount_usd, 0) AS amount_usd), date_trunc('month', posting_date)::DATE AS period
FROM expense_lines
