SELECT 'invoices' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
       min(id) AS min_id, max(id) AS max_id,
       7 * count(*) - count(id) - count(provider) - count(service_type) - count(diagnosed_date)
           - count(invoice_date) - count(encounter_id) - count(invoiced_amount) AS null_cells
FROM invoices
UNION ALL
SELECT 'invoice_lines', count(*), count(DISTINCT id), min(id), max(id),
       6 * count(*) - count(id) - count(invoice_id) - count(provider) - count(name) - count(quantity) - count(price)
FROM invoice_lines
UNION ALL
SELECT 'encounters', count(*), count(DISTINCT id), min(id), max(id),
       5 * count(*) - count(id) - count(provider) - count(encounter_code) - count(started_on) - count(member_id)
FROM encounters
