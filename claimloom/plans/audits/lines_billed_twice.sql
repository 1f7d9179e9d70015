SELECT invoice_id, item, CAST(quantity AS DECIMAL(38, 2)) AS quantity, CAST(price AS DECIMAL(38, 2)) AS price,
       min(id) AS first_line_id, count(*) AS lines, sum(line_value) - min(line_value) AS excess_value
FROM ${valued_lines}
WHERE invoice_id IS NOT NULL AND item IS NOT NULL AND isfinite(quantity) AND isfinite(price)
GROUP BY 1, 2, 3, 4
HAVING count(*) > 1
