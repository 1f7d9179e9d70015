WITH priced AS (
    SELECT * FROM (SELECT * REPLACE (CASE WHEN isfinite(price) THEN CAST(price AS DECIMAL(38, 2)) END AS price)
                   FROM ${valued_lines})
    WHERE item IS NOT NULL AND price > 0
), medians AS (
    SELECT item, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
    FROM priced GROUP BY item HAVING count(*) >= 20
)
SELECT id AS line_id, invoice_id, provider, item, price, median_price, CAST(price AS DOUBLE) / median_price AS ratio
FROM priced JOIN medians USING (item)
WHERE price > 3 * median_price
