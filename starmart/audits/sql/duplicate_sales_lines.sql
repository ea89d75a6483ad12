SELECT *, ((copies - 1) * abs(sls_sales))::DECIMAL(20, 2) AS excess_amount
FROM (SELECT *, count(*) AS copies FROM crm_sales_details GROUP BY ALL)
WHERE copies > 1
