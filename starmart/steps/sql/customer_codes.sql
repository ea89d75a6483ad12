SELECT cid,
       right(cid, 5) AS result,
       count(*) AS row_count
FROM erp_cust_az12
GROUP BY cid
