SELECT prd_id,
       nullif(trim(substr(r.prd_key, 7), $whitespace), '') AS prd_key,
       nullif(trim(replace(left(r.prd_key, 5), '-', '_'), $whitespace), '') AS prd_subcategory,
       nullif(trim(r.prd_nm, $whitespace), '') AS prd_nm,
       CAST(CASE WHEN r.prd_cost >= 0 THEN r.prd_cost ELSE 0 END AS DECIMAL(10, 2)) AS prd_cost,
       CASE trim(coalesce(r.prd_line, 'Other'), $whitespace)
            WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Sport' WHEN 'M' THEN 'Mountain'
            WHEN 'T' THEN 'Touring' WHEN '' THEN NULL
            ELSE trim(coalesce(r.prd_line, 'Other'), $whitespace) END AS prd_line,
       prd_start_dt,
       CASE WHEN r.prd_key IS NOT NULL THEN lead(prd_start_dt) OVER versions - 1 END AS prd_end_dt
FROM crm_prd_info r
WINDOW versions AS (
    PARTITION BY substr(r.prd_key, 7)
    ORDER BY prd_start_dt, prd_id, r.prd_key, r.prd_nm, r.prd_cost, r.prd_line, r.prd_end_dt)
