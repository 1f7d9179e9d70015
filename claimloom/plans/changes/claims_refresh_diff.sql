WITH old_rows AS MATERIALIZED ${claims}, new_rows AS MATERIALIZED ${claims_incremental_refresh},
differing AS (
    SELECT invoiceid FROM (SELECT * FROM old_rows EXCEPT ALL SELECT * FROM new_rows)
    UNION
    SELECT invoiceid FROM (SELECT * FROM new_rows EXCEPT ALL SELECT * FROM old_rows)
), sides AS (
    SELECT side, invoiceid, invoiceprovider, service_type, diagnosed_date, invoice_date, encounter_id, invoiced_amount,
           count(*) AS n
    FROM (SELECT 'old' AS side, * FROM old_rows UNION ALL SELECT 'new', * FROM new_rows)
    GROUP BY ALL
)
SELECT d.invoiceid, CASE WHEN a.n IS NULL THEN 'added' WHEN b.n IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(a.n, 0) AS rows_before, coalesce(b.n, 0) AS rows_after,
       list_filter([
           CASE WHEN a.invoiceprovider IS DISTINCT FROM b.invoiceprovider THEN 'invoiceprovider' END,
           CASE WHEN a.service_type IS DISTINCT FROM b.service_type THEN 'service_type' END,
           CASE WHEN a.diagnosed_date IS DISTINCT FROM b.diagnosed_date THEN 'diagnosed_date' END,
           CASE WHEN a.invoice_date IS DISTINCT FROM b.invoice_date THEN 'invoice_date' END,
           CASE WHEN a.encounter_id IS DISTINCT FROM b.encounter_id THEN 'encounter_id' END,
           CASE WHEN a.invoiced_amount IS DISTINCT FROM b.invoiced_amount THEN 'invoiced_amount' END
       ], lambda name: name IS NOT NULL AND a.n IS NOT NULL AND b.n IS NOT NULL) AS changed_columns
FROM differing d
LEFT JOIN sides a ON a.invoiceid = d.invoiceid AND a.side = 'old'
LEFT JOIN sides b ON b.invoiceid = d.invoiceid AND b.side = 'new'
