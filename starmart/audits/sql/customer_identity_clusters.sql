WITH RECURSIVE codes AS (
    SELECT DISTINCT cst_id, nullif(right(trim(cst_key, $whitespace), 5), '') AS code
    FROM crm_cust_info WHERE cst_id IS NOT NULL),
reach AS (
    SELECT cst_id, cst_id AS other FROM codes
    UNION
    SELECT reach.cst_id, b.cst_id
    FROM reach JOIN codes a ON a.cst_id = reach.other JOIN codes b ON b.code = a.code)
SELECT cst_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY cst_id
