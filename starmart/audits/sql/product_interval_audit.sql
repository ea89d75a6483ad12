SELECT product_number, count(*) AS versions,
       count(*) FILTER (prd_start_dt IS NULL) AS undated,
       count(*) FILTER (prd_end_dt < prd_start_dt) AS inverted,
       count(*) FILTER (coalesce(prd_end_dt, next_start) >= next_start) AS overlapping,
       count(*) FILTER (prd_end_dt < next_start - 1) AS gapped
FROM (SELECT *, trim(substr(prd_key, 7), $whitespace) AS product_number,
             lead(prd_start_dt) OVER (
                 PARTITION BY product_number ORDER BY prd_start_dt, prd_end_dt) AS next_start
      FROM crm_prd_info)
WHERE product_number <> ''
GROUP BY product_number
HAVING undated + inverted + overlapping + gapped > 0
