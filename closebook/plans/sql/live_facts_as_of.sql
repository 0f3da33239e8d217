-- uses: deals_at_month_end as deals, live_facts
SELECT * FROM live_facts
