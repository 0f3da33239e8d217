-- uses: won_facts
SELECT period, if(opportunity_id IS NULL, 'Not in CRM', coalesce(parent, 'Unmapped')) AS team_group,
       count(*) AS n_rows, sum(total_acv_usd)::DECIMAL(28, 6) AS total_acv_usd
FROM won_facts
LEFT JOIN (
    SELECT sfdc_opp_id, opportunity_id, booking_team
    FROM crm_opportunities
    WHERE sfdc_opp_id <> ''
    QUALIFY opportunity_id = min(opportunity_id) OVER (PARTITION BY sfdc_opp_id)
) USING (sfdc_opp_id)
LEFT JOIN (
    SELECT child_name, min(parent_name) AS parent FROM dimension_maps WHERE map_name = 'booking_team' GROUP BY ALL
) ON child_name = booking_team
GROUP BY period, team_group
