SELECT id, provider, service_type, diagnosed_date, invoice_date, encounter_id, invoiced_amount
FROM invoices WHERE id NOT IN (SELECT id FROM invoice_changes)
UNION ALL
SELECT id, provider, service_type, diagnosed_date, invoice_date, encounter_id, invoiced_amount
FROM ${latest_changes} WHERE op <> 'D'
