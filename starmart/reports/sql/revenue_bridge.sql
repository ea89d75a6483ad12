WITH yearly AS (
    SELECT category, product_number, year(order_date)::INTEGER AS sold_in,
           sum(sales_amount) AS amount, sum(quantity) AS units
    FROM star_lines
    WHERE order_date IS NOT NULL AND sales_amount IS NOT NULL AND quantity > 0
    GROUP BY ALL
)
SELECT category, order_year,
       coalesce(sum(earlier), 0)::DECIMAL(20, 2) AS prior_revenue,
       coalesce(sum(at_prior_price - earlier), 0)::DECIMAL(30, 2) AS volume_effect,
       coalesce(sum(later - at_prior_price), 0)::DECIMAL(30, 2) AS price_effect,
       coalesce(sum(later) FILTER (earlier IS NULL), 0)::DECIMAL(20, 2) AS gained_revenue,
       coalesce(sum(earlier) FILTER (later IS NULL), 0)::DECIMAL(20, 2) AS lost_revenue,
       coalesce(sum(later), 0)::DECIMAL(20, 2) AS revenue
FROM (SELECT coalesce(a.category, b.category) AS category,
             coalesce(a.sold_in + 1, b.sold_in) AS order_year,
             a.amount AS earlier, b.amount AS later,
             (((a.amount * 200)::HUGEINT * b.units + a.units) // (2 * a.units))::DECIMAL(30, 0)
                 * 0.01 AS at_prior_price
      FROM yearly a FULL JOIN yearly b
        ON a.category IS NOT DISTINCT FROM b.category AND a.product_number = b.product_number
           AND a.sold_in + 1 = b.sold_in)
WHERE order_year BETWEEN 2022 AND 2024
GROUP BY category, order_year
