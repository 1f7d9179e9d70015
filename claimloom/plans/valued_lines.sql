-- Invoice lines with their item and their value in exact decimals.
SELECT *,
       nullif(lower(trim(name, ' ')), '') AS item,
       CAST(CASE WHEN isfinite(price) AND isfinite(quantity)
                 THEN CAST(price AS DECIMAL(19, 2)) * CAST(quantity AS DECIMAL(19, 2)) ELSE 0 END
            AS DECIMAL(38, 4)) AS line_value
FROM invoice_lines
