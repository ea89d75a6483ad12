SELECT *, CASE WHEN prd_key IS NOT NULL THEN lead(prd_start_dt) OVER versions - 1 END AS valid_to
FROM crm_prd_info
WINDOW versions AS (
    PARTITION BY substr(prd_key, 7)
    ORDER BY prd_start_dt, prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_end_dt)
