WITH elements AS (
    SELECT id, NULL::BIGINT AS change_id, NULL::TIMESTAMP AS changed_at, 'I' AS op,
           provider, service_type, diagnosed_date, invoice_date, encounter_id, invoiced_amount
    FROM invoices
    UNION ALL
    SELECT DISTINCT id, change_id, changed_at, op,
           provider, service_type, diagnosed_date, invoice_date, encounter_id, invoiced_amount
    FROM invoice_changes
)
SELECT id, CAST(count(*) FILTER (op <> 'D') OVER w AS INTEGER) AS version_no, change_id, changed_at AS valid_from,
       lead(changed_at) OVER w AS valid_to,
       provider, service_type, diagnosed_date, invoice_date, encounter_id, invoiced_amount
FROM elements
WINDOW w AS (PARTITION BY id ORDER BY changed_at NULLS FIRST, change_id)
QUALIFY op <> 'D'
