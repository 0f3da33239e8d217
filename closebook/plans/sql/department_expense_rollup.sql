-- uses: ledger_lines, department_levels
SELECT period, level AS department, sum(if(l.department = level, amount_usd, 0))::DECIMAL(28, 2) AS own_usd,
       sum(amount_usd)::DECIMAL(28, 2) AS total_usd, count(*) AS n_lines
FROM ledger_lines l
JOIN department_levels USING (department)
WHERE period IS NOT NULL
GROUP BY period, level
