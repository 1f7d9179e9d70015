WITH dated AS (
    SELECT i.id, i.provider, arg_max(r.fetch_id, r.response_no) AS fetch_id
    FROM invoices i LEFT JOIN ${usable_responses} r ON r.fetched_at <= i.invoice_date
    GROUP BY i.id, i.provider
)
SELECT d.id AS invoice_id, d.provider, d.fetch_id, e.entry_no IS NOT NULL AS listed, e.mondayapi_name
FROM dated d LEFT JOIN ${board_entries} e ON e.fetch_id = d.fetch_id AND e.mondayapi_code = d.provider
QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY e.entry_no) = 1
