-- uses: acv_by_product
SELECT date_trunc('quarter', period)::DATE AS quarter_start, coalesce(parent, 'Unmapped') AS family,
       sum(COLUMNS('sales_led|cpi|total'))::DECIMAL(28, 6)
FROM acv_by_product
LEFT JOIN (
    SELECT child_name, min(parent_name) AS parent FROM dimension_maps WHERE map_name = 'product' GROUP BY ALL
) ON child_name = product
GROUP BY quarter_start, family
