WITH supported AS (SELECT *, count(*) OVER (PARTITION BY item) AS support FROM basket_items)
SELECT a.item AS product_a, b.item AS product_b, count(*) AS baskets_both,
       a.support AS baskets_a, b.support AS baskets_b,
       count(*) * (SELECT count(DISTINCT basket) FROM basket_items)
           / (a.support * b.support) AS lift
FROM supported a
JOIN supported b ON a.basket = b.basket AND a.item < b.item
GROUP BY a.item, b.item, a.support, b.support
HAVING count(*) >= 3
