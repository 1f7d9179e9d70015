SELECT column_name, label,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY label NULLS LAST) - 1 AS INTEGER) AS code,
       count(*) AS claims_rows
FROM ${claims}
UNPIVOT INCLUDE NULLS (label FOR column_name IN (service_type, invoice_linesname, mondayapi_name, card_type, status))
GROUP BY column_name, label
