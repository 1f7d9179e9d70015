-- One row per invoice line, encounter and card of the member.
SELECT i.id AS invoiceid, i.provider AS invoiceprovider, i.service_type, i.diagnosed_date, i.invoice_date,
       i.encounter_id, i.invoiced_amount,
       l.id AS invoice_linesid, l.provider AS invoice_linesprovider, l.name AS invoice_linesname, l.quantity, l.price,
       e.id AS encountersid, e.provider AS encountersprovider, e.encounter_code, e.started_on, e.member_id,
       c.id AS parquetsid, c.status, c.card_type
FROM invoice_lines l
JOIN invoices i ON i.id = l.invoice_id
JOIN encounters e ON e.id = i.encounter_id
JOIN cards c ON c.beneficiary_id = e.member_id
