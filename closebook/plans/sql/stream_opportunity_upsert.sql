-- uses: deal_versions
SELECT * FROM deal_versions QUALIFY modified_at = max(modified_at) OVER (PARTITION BY opportunity_id)
