-- uses: unified_facts
SELECT fact_no, period, data_source, ucid, uoid, geo, is_closed_won,
       regexp_replace(field, '_[a-z]+$', '') AS product,
       CASE WHEN field LIKE '%sl' THEN 'sales_led' WHEN field LIKE '%cpi' THEN 'cpi' ELSE 'single' END AS measure,
       amount_usd
FROM (
    UNPIVOT (SELECT *, row_number() OVER () AS fact_no FROM unified_facts)
    ON COLUMNS('_(sl|cpi|acv)$') INTO NAME field VALUE amount_usd
)
