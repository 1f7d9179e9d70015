SELECT id, count(*) OVER (PARTITION BY id) AS changes, change_id, changed_at, op = 'D' AS deleted,
       CASE WHEN op <> 'D' THEN provider END AS provider,
       CASE WHEN op <> 'D' THEN service_type END AS service_type,
       CASE WHEN op <> 'D' THEN diagnosed_date END AS diagnosed_date,
       CASE WHEN op <> 'D' THEN invoice_date END AS invoice_date,
       CASE WHEN op <> 'D' THEN encounter_id END AS encounter_id,
       CASE WHEN op <> 'D' THEN invoiced_amount END AS invoiced_amount
FROM (SELECT DISTINCT ON (change_id) * FROM invoice_changes)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) = 1
