-- uses: ledger_lines, department_levels
SELECT period, gl_account, count(*) AS n_lines, sum(amount_usd)::DECIMAL(28, 2) AS expense_usd
FROM ledger_lines
JOIN department_levels USING (department)
WHERE level = 'Sales & Marketing' AND period IS NOT NULL
GROUP BY period, gl_account
