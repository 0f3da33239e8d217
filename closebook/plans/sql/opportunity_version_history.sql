-- uses: deal_versions
SELECT opportunity_id, (row_number() OVER deal)::INT AS version_no,
       modified_at AS valid_from, lead(modified_at) OVER deal AS valid_to,
       change_id, stage, close_date, currency, is_deleted,
       coalesce(list_sum([*COLUMNS('_(sl|cpi|acv)$')]), 0)::DECIMAL(28, 2) AS native_total
FROM deal_versions
WINDOW deal AS (PARTITION BY opportunity_id ORDER BY modified_at)
