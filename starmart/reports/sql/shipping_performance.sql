SELECT country, date_trunc('month', order_date)::DATE AS order_month, count(*) AS lines,
       count(*) FILTER (shipping_date > due_date) AS late_lines, sum(days) / count(*) AS mean_days,
       list(days ORDER BY days)[(count(*) * 50 + 99) // 100] AS median_days,
       list(days ORDER BY days)[(count(*) * 95 + 99) // 100] AS p95_days
FROM (SELECT *, (shipping_date - order_date)::INTEGER AS days FROM star_lines)
WHERE days IS NOT NULL
GROUP BY country, order_month
