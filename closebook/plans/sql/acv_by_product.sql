-- uses: fact_amounts
SELECT period, product,
       sum(if(measure = 'sales_led', amount_usd, 0))::DECIMAL(28, 6) AS sales_led,
       sum(if(measure = 'cpi', amount_usd, 0))::DECIMAL(28, 6) AS cpi,
       sum(amount_usd)::DECIMAL(28, 6) AS total
FROM fact_amounts
WHERE is_closed_won AND measure <> 'single'
GROUP BY period, product
