-- uses: fact_amounts
SELECT * EXCLUDE (fact_no) FROM fact_amounts WHERE amount_usd <> 0
