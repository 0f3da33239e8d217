-- uses: acv_by_geo
WITH months AS (
    SELECT min(period) AS first, unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH))::DATE AS month
    FROM acv_by_geo
), sums AS (
    SELECT geo, month,
           sum(if(period = month, total_acv_usd, 0)) AS acv_usd,
           sum(if(period BETWEEN date_trunc('quarter', month) AND month, total_acv_usd, 0)) AS qtd_usd,
           sum(if(period BETWEEN date_trunc('year', month) AND month, total_acv_usd, 0)) AS ytd_usd,
           sum(if(period BETWEEN month - INTERVAL 11 MONTH AND month, total_acv_usd, 0)) AS ttm_usd,
           sum(if(period = month - INTERVAL 12 MONTH, total_acv_usd, 0))
               FILTER (month - INTERVAL 12 MONTH >= first) AS prior_year_usd
    FROM acv_by_geo, months
    GROUP BY geo, month
)
SELECT geo, month AS period, COLUMNS('_usd$')::DECIMAL(28, 6),
       if(prior_year_usd > 0, acv_usd / prior_year_usd - 1, NULL) AS yoy_growth
FROM sums
