-- uses: flash_facts
SELECT *, date_trunc('month', eom)::DATE AS period FROM flash_facts
