WITH RECURSIVE held AS (
    SELECT basket, [item] AS items FROM basket_items
    UNION ALL
    SELECT basket, list_append(items, item)
    FROM held JOIN basket_items USING (basket)
    WHERE item > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, item)
            >= (SELECT greatest(10, 0.0002 * count(DISTINCT basket)) FROM basket_items))
SELECT array_to_string(items, '|') AS products, len(items)::INTEGER AS set_size, count(*) AS baskets
FROM held
WHERE len(items) > 1
GROUP BY items
