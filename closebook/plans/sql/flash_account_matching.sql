-- uses: flash_facts, account_names
-- DuckDB counts edits in bytes, so each character of a pair is first mapped to a single byte.
WITH sought AS (
    SELECT trim(regexp_replace(lower(account_name), '[\pZ\t-\r\x85]+', ' ', 'g')) AS name_key,
           count(*) AS n_rows
    FROM flash_facts
    WHERE coalesce(ucid, '') = '' AND name_key <> ''
    GROUP BY name_key
), pairs AS (
    SELECT s.name_key, a.name_key AS other, account_id, ucid,
           regexp_replace(s.name_key || a.name_key, '[[:ascii:]]+', '', 'g') AS wide
    FROM sought s
    JOIN account_names a ON abs(length(s.name_key) - length(a.name_key)) <= 2 AND ucid IS NOT NULL
), distances AS (
    SELECT name_key, account_id, ucid, levenshtein(
        translate(name_key, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
        translate(other, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    )::INT AS n_edits
    FROM pairs
)
SELECT name_key, n_rows, account_id, ucid, n_edits
FROM sought
LEFT JOIN (FROM distances WHERE n_edits <= 2) USING (name_key)
QUALIFY row_number() OVER (PARTITION BY name_key ORDER BY n_edits, account_id) = 1
