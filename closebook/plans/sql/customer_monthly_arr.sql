-- uses: month_end_balances
SELECT period, ucid, coalesce(sum(arr), 0)::DECIMAL(28, 2) AS arr,
       count(DISTINCT subscription_id) FILTER (arr > 0) AS n_subscriptions,
       count(DISTINCT product) FILTER (arr > 0) AS n_products
FROM month_end_balances
WHERE ucid IS NOT NULL
GROUP BY period, ucid
