SELECT
    upload_id, source_file, row_no,
    regexp_replace(
        nullif(COLUMNS([
            'ucid', 'account_name', 'uoid', 'sfdc_opp_id', 'geo', 'tier', 'enterprise_flag',
            'segment', 'fulfillment_channel', 'new_vs_existing', 'deal_type', 'stage'
        ]), ''),
        '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'
    ),
    try_strptime(
        regexp_extract(left(COLUMNS('^(eom|close_date)$'), 10), '^(\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4})$'),
        ['%Y-%m-%d', '%m/%d/%Y']
    )::DATE,
    coalesce(
        try_cast(try_cast(regexp_extract(
            COLUMNS('_(usd|sl|cpi|acv)$'),
            '^[\pZ\t-\r\x85]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\pZ\t-\r\x85]*$', 1
        ) AS DECIMAL(38, 20)) AS DECIMAL(18, 6)),
        0
    )
FROM flash_rows
