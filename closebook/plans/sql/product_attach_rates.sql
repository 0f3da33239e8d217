-- uses: fact_amounts
WITH owned AS (
    SELECT DISTINCT ucid, product
    FROM fact_amounts
    WHERE is_closed_won AND measure <> 'single' AND ucid <> ''
    GROUP BY fact_no, ucid, product
    HAVING sum(amount_usd) > 0
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS n FROM owned
)
SELECT a.product, b.product AS other_product, a.n AS n_owners, count(*) AS n_both,
       count(*) / a.n AS attach_rate,
       count(*) / a.n / (b.n / (SELECT count(DISTINCT ucid) FROM owned)) AS lift
FROM counted a
JOIN counted b ON a.ucid = b.ucid AND a.product <> b.product
GROUP BY a.product, b.product, a.n, b.n
