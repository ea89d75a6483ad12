SELECT CASE WHEN birthdate <= order_date
            THEN (year(order_date) - year(birthdate)
                  - (strftime(order_date, '%m%d') < strftime(birthdate, '%m%d'))::INT) // 10 * 10
       END::INTEGER AS age_band,
       gender, marital_status, count(DISTINCT customer_key) AS customers, count(*) AS lines,
       coalesce(sum(sales_amount), 0)::DECIMAL(20, 2) AS revenue
FROM star_lines
GROUP BY ALL
