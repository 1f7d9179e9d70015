SELECT i.provider AS invoice_provider, l.provider AS line_provider, e.provider AS encounter_provider,
       count(*) AS lines, count(DISTINCT i.id) AS invoices, sum(l.line_value) AS line_value
FROM ${valued_lines} l
JOIN invoices i ON i.id = l.invoice_id
LEFT JOIN encounters e ON e.id = i.encounter_id
WHERE i.provider <> l.provider OR i.provider <> e.provider OR l.provider <> e.provider
GROUP BY 1, 2, 3
