-- uses: paying_customers
SELECT period, if(c.arr < 100000, 'under_100k', if(c.arr < 1000000, '100k_to_1m', '1m_plus')) AS band,
       count(*) AS n_customers, sum(c.arr)::DECIMAL(28, 2) AS arr, median(c.arr::DOUBLE) AS median_arr,
       count(*) FILTER (n_products >= 2) AS n_multi_product
FROM paying_customers c
GROUP BY period, band
