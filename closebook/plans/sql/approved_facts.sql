-- uses: monthly_flash_facts, period_locks
SELECT * FROM monthly_flash_facts SEMI JOIN period_locks USING (period, upload_id)
