SELECT nullif(trim(id, $whitespace), '') AS id,
       nullif(trim(cat, $whitespace), '') AS cat,
       nullif(trim(subcat, $whitespace), '') AS subcat,
       nullif(trim(maintenance, $whitespace), '') AS maintenance
FROM erp_px_cat_g1v2
