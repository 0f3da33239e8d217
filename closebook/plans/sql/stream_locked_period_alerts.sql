-- uses: deal_totals, covered_months
SELECT DISTINCT
    change_id, opportunity_id, o.period AS old_period, n.period AS new_period,
    o.stage AS old_stage, n.stage AS new_stage, n.is_deleted,
    (coalesce(n.native_total, 0) - coalesce(o.native_total, 0))::DECIMAL(28, 2) AS native_change
FROM (
    SELECT *, date_trunc('month', close_date)::DATE AS period,
           list_sum([*COLUMNS('_(sl|cpi|acv)$')]) AS native_total
    FROM crm_opportunity_changes
) n
LEFT JOIN deal_totals o USING (opportunity_id)
JOIN covered_months locked ON locked.period IN (o.period, n.period)
WHERE o.modified_at IS NULL OR n.modified_at >= o.modified_at
