-- uses: deals
SELECT *, date_trunc('month', close_date)::DATE AS period,
       coalesce(list_sum([*COLUMNS('_(sl|cpi|acv)$')]), 0)::DECIMAL(28, 2) AS native_total
FROM deals
