WITH judged AS (
    SELECT l.*,
           CASE WHEN i.id IS NULL THEN 'no_invoice'
                WHEN e.id IS NULL THEN 'no_encounter'
                WHEN NOT EXISTS (SELECT 1 FROM cards WHERE beneficiary_id = e.member_id) THEN 'no_card'
                WHEN NOT EXISTS (SELECT 1 FROM ${provider_lookup} WHERE mondayapi_code = i.provider) THEN 'no_provider'
                ELSE 'kept' END AS outcome
    FROM ${valued_lines} l
    LEFT JOIN invoices i ON i.id = l.invoice_id
    LEFT JOIN encounters e ON e.id = i.encounter_id
)
SELECT outcome, count(id) AS lines, count(DISTINCT invoice_id) AS invoices, coalesce(sum(line_value), 0) AS line_value
FROM (SELECT unnest(['no_invoice', 'no_encounter', 'no_card', 'no_provider', 'kept']) AS outcome)
LEFT JOIN judged USING (outcome)
GROUP BY outcome
