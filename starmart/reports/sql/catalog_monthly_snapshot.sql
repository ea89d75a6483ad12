SELECT day::DATE AS snapshot_date, category, count(DISTINCT product_number) AS products,
       count(*) AS versions, sum(cost)::DECIMAL(20, 2) AS total_cost
FROM generate_series(DATE '2021-01-01', DATE '2024-12-01', INTERVAL 1 MONTH) days (day)
JOIN dim_products ON start_date <= day AND (end_date IS NULL OR end_date >= day)
WHERE product_number IS NOT NULL
GROUP BY ALL
