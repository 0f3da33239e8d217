WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, coalesce(CAST(item_id AS VARCHAR), ''), text FROM benchmark
),
worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
lengths AS (SELECT DISTINCT least(len(words), 13) AS n FROM worded WHERE doc_id IS NULL AND len(words) > 0),
runs AS (
    SELECT doc_id, item_id, n, unnest(range(1, len(words) - n + 2)) AS first,
        unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN range(1, len(words) - n + 2)]) AS run
    FROM worded JOIN lengths ON doc_id IS NOT NULL OR n = least(len(words), 13)
),
hits AS (
    SELECT d.doc_id, b.item_id, unnest(range(d.first, d.first + d.n)) AS word
    FROM runs d JOIN runs b USING (run)
    WHERE d.doc_id IS NOT NULL AND b.item_id IS NOT NULL
)
SELECT doc_id, len(any_value(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT hits.item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT hits.item_id, ',' ORDER BY hits.item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
GROUP BY doc_id
