WITH grouped AS (
    SELECT id, invoice_date, first_value(id) OVER w AS original_id, first_value(invoice_date) OVER w AS original_date
    FROM ${valued_invoices}
    WHERE encounter_id IS NOT NULL AND provider IS NOT NULL AND amount IS NOT NULL
    WINDOW w AS (PARTITION BY encounter_id, provider, amount ORDER BY invoice_date NULLS LAST, id)
), contents AS (
    SELECT invoice_id, list((name, quantity, price) ORDER BY name, quantity, price) AS lines
    FROM invoice_lines GROUP BY invoice_id
)
SELECT g.id AS invoice_id, original_id, CAST(date_diff('day', original_date, invoice_date) AS INTEGER) AS days_after,
       own.lines IS NOT DISTINCT FROM original.lines AS same_lines
FROM grouped g
LEFT JOIN contents own ON own.invoice_id = g.id
LEFT JOIN contents original ON original.invoice_id = g.original_id
WHERE g.id <> original_id
