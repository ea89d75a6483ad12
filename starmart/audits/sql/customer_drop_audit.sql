SELECT r.cst_id, raw_rows, raw_rows - coalesce(complete_rows, 0) AS incomplete_rows,
       coalesce(complete_rows - 1, 0) AS superseded_rows,
       CASE WHEN complete_rows IS NULL THEN 'lost' WHEN newest > kept THEN 'stale' ELSE 'current'
       END AS outcome
FROM (SELECT cst_id, count(*) AS raw_rows, max(cst_create_date) AS newest
      FROM crm_cust_info GROUP BY cst_id) r
LEFT JOIN (SELECT cst_id, count(*) AS complete_rows, max(cst_create_date) AS kept
           FROM complete_customer_records GROUP BY cst_id) USING (cst_id)
WHERE raw_rows > 1 OR complete_rows IS NULL
