-- uses: ledger_lines
SELECT period, department, count(*) AS n_lines, sum(amount_usd)::DECIMAL(28, 2) AS expense_usd,
       sum(if(make_timestamp(epoch_us(entered_at)) >= period + INTERVAL 1 MONTH, amount_usd, 0))::DECIMAL(28, 2)
           AS late_usd
FROM ledger_lines
GROUP BY period, department
