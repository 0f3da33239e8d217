-- uses: flash_cell_cleansing
SELECT
    c.* REPLACE (
        CASE c.tier WHEN 'Enterprise' THEN 'Tier 1/2' WHEN 'Non-Enterprise' THEN 'Tier 3'
            ELSE nullif(c.tier, '') END AS tier,
        if(c.fulfillment_channel = '#N/A', 'Unknown', c.fulfillment_channel) AS fulfillment_channel
    ),
    c.stage IN ('Closed Won', 'Stage 5 - Closed Won') AS is_closed_won,
    c.stage IN ('Stage 4 - Closed Pending', '6 - Closed/Pending') AS is_closed_pending,
    'flash' AS data_source
FROM flash_cell_cleansing c
JOIN flash_rows r USING (upload_id, source_file, row_no)
WHERE (is_closed_won OR is_closed_pending) AND c.eom <= r.uploaded_on
