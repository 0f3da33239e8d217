SELECT * EXCLUDE (published_at)
FROM (FROM crm_opportunities UNION ALL BY NAME FROM crm_opportunity_changes)
QUALIFY row_number() OVER (PARTITION BY opportunity_id, modified_at ORDER BY change_id DESC NULLS LAST) = 1
