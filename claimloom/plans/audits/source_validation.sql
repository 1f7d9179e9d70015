WITH linked AS (
    SELECT i.*, e.id AS known_encounter, e.started_on FROM invoices i LEFT JOIN encounters e ON e.id = i.encounter_id
)
SELECT 'invoices_no_encounter' AS rule, count(*) AS checked_rows,
       count(*) FILTER (known_encounter IS NULL) AS failed_rows
FROM linked
UNION ALL
SELECT 'invoices_no_lines', count(*), count(*) FILTER (NOT EXISTS (SELECT 1 FROM invoice_lines WHERE invoice_id = i.id))
FROM invoices i
UNION ALL
SELECT 'invoices_no_date', count(*), count(*) FILTER (invoice_date IS NULL) FROM invoices
UNION ALL
SELECT 'invoices_before_encounter', count(*), count(*) FILTER (invoice_date < started_on) FROM linked
UNION ALL
SELECT 'invoice_lines_no_invoice', count(*),
       count(*) FILTER (NOT EXISTS (SELECT 1 FROM invoices i WHERE i.id = l.invoice_id))
FROM invoice_lines l
UNION ALL
SELECT 'invoice_lines_bad_price', count(*), count(*) FILTER (price IS NULL OR NOT isfinite(price) OR price < 0)
FROM invoice_lines
UNION ALL
SELECT 'invoice_lines_bad_quantity', count(*),
       count(*) FILTER (quantity IS NULL OR NOT isfinite(quantity) OR quantity <= 0)
FROM invoice_lines
UNION ALL
SELECT 'encounters_no_card', count(*),
       count(*) FILTER (NOT EXISTS (SELECT 1 FROM cards WHERE beneficiary_id = e.member_id))
FROM encounters e
UNION ALL
SELECT 'cards_no_key', count(*), count(*) FILTER (id IS NULL OR beneficiary_id IS NULL) FROM cards
UNION ALL
SELECT 'cards_repeated', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ${cards_stage})) FROM cards
