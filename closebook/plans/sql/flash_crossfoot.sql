-- uses: flash_facts
SELECT *, (total_acv_usd - cell_sum)::DECIMAL(28, 6) AS diff
FROM (
    SELECT upload_id, source_file, row_no, uoid, eom, total_acv_usd,
           list_sum([*COLUMNS('_(sl|cpi|acv)$')])::DECIMAL(28, 6) AS cell_sum
    FROM flash_facts
)
WHERE abs(diff) > 0.01
