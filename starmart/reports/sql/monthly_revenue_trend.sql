WITH monthly AS (
    SELECT category, date_trunc('month', order_date)::DATE AS order_month,
           coalesce(sum(sales_amount), 0)::DECIMAL(20, 2) AS revenue
    FROM star_lines WHERE order_date IS NOT NULL GROUP BY ALL)
SELECT m.*,
       sum(m.revenue) OVER (PARTITION BY m.category, year(m.order_month)
                            ORDER BY m.order_month)::DECIMAL(20, 2) AS revenue_ytd,
       p.revenue AS revenue_prior_year,
       m.revenue::DOUBLE / nullif(p.revenue, 0)::DOUBLE AS growth
FROM monthly m
LEFT JOIN monthly p
  ON p.category IS NOT DISTINCT FROM m.category AND p.order_month = m.order_month - INTERVAL 1 YEAR
