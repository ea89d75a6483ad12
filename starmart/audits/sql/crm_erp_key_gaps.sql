SELECT customer_code, count(*) FILTER (origin = 'crm') AS crm_rows,
       count(*) FILTER (origin = 'demographics') AS demographic_rows,
       count(*) FILTER (origin = 'locations') AS location_rows
FROM (SELECT right(cst_key, 5) AS customer_code, 'crm' AS origin FROM clean_customers
      UNION ALL SELECT cid, 'demographics' FROM clean_demographics
      UNION ALL SELECT cid, 'locations' FROM clean_locations)
WHERE customer_code IS NOT NULL
GROUP BY customer_code
HAVING [crm_rows, demographic_rows, location_rows] <> [1, 1, 1]
