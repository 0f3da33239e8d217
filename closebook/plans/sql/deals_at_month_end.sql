SELECT *
FROM (
    FROM crm_opportunities
    UNION ALL BY NAME
    FROM crm_opportunity_changes WHERE published_at < TIMESTAMPTZ '2026-07-01 00:00:00Z'
)
QUALIFY row_number() OVER (
    PARTITION BY opportunity_id ORDER BY modified_at DESC, change_id DESC NULLS LAST
) = 1
