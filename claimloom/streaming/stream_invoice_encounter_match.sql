SELECT i.id AS invoice_id, i.encounter_id, i.invoice_date, e.id IS NOT NULL AS matched, e.member_id, e.started_on
FROM invoices i
LEFT JOIN encounters e
  ON e.id = i.encounter_id AND i.invoice_date BETWEEN e.started_on AND e.started_on + INTERVAL 720 HOUR
