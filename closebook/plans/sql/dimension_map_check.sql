WITH uses(map_name, child_name) AS (
    SELECT 'product', unnest([
        'alder', 'birch', 'cedar', 'dogwood', 'elm', 'fir', 'ginkgo', 'hazel', 'ivy', 'juniper',
        'kapok', 'larch', 'maple', 'nutmeg', 'olive'
    ])
    UNION ALL SELECT 'booking_team', booking_team FROM crm_opportunities
    UNION ALL SELECT 'department', department FROM hr_employees
    UNION ALL SELECT 'department', department FROM expense_lines
    UNION ALL
    SELECT map_name, parent_name
    FROM (SELECT DISTINCT * FROM dimension_maps)
    WHERE map_name = 'department' AND child_name IS NOT NULL
), names AS (
    SELECT map_name, child_name, coalesce(COLUMNS('^n_'), 0)
    FROM (SELECT *, count(*) AS n_uses FROM uses GROUP BY ALL)
    FULL JOIN (
        SELECT map_name, child_name, count(*) AS n_entries, count(DISTINCT parent_name) AS n_parents
        FROM dimension_maps
        GROUP BY ALL
    ) USING (map_name, child_name)
    WHERE child_name IS NOT NULL
)
SELECT *, CASE
    WHEN n_parents > 1 THEN 'several_parents'
    WHEN n_uses = 0 THEN 'unused'
    WHEN if(map_name = 'department', n_entries, n_parents) = 0 THEN 'unmapped'
END AS fault
FROM names
WHERE fault IS NOT NULL
