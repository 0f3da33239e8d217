-- uses: acv_by_product
SELECT *, (row_number() OVER (ORDER BY total DESC, product))::INT AS rank_no
FROM (SELECT product, sum(COLUMNS('sales_led|cpi|total'))::DECIMAL(28, 6) FROM acv_by_product GROUP BY product)
WHERE total <> 0
