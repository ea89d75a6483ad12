SELECT cst_id AS retired_id, cluster_id AS surviving_id, count(sls_cust_id) AS lines,
       coalesce(sum(sls_sales), 0)::DECIMAL(20, 2) AS amount
FROM customer_identity_clusters
LEFT JOIN standardised_sales ON sls_cust_id = cst_id
WHERE cst_id <> cluster_id
GROUP BY ALL
