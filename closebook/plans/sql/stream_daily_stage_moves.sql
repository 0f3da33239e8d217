-- uses: deal_versions
WITH statuses AS (
    SELECT opportunity_id, modified_at, change_id, lower(rtrim(stage, ' ')) AS label, CASE
        WHEN is_deleted THEN 'deleted'
        WHEN label IN ('closed won', 'stage 5 - closed won') THEN 'won'
        WHEN label IN ('stage 4 - closed pending', '6 - closed/pending') THEN 'pending'
        WHEN label = 'closed lost' THEN 'lost'
        ELSE 'open'
    END AS to_status
    FROM deal_versions
), steps AS (
    SELECT *, lag(to_status, 1, 'new') OVER (PARTITION BY opportunity_id ORDER BY modified_at) AS from_status
    FROM statuses
)
SELECT make_timestamp(epoch_us(modified_at))::DATE AS move_date, from_status, to_status,
       count(*) AS n_moves, count(DISTINCT opportunity_id) AS n_deals
FROM steps
WHERE change_id IS NOT NULL AND from_status <> to_status
GROUP BY ALL
