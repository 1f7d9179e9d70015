SELECT provider, count(*) AS invoices, sum(money) AS invoiced_total,
       min(invoice_date) AS first_invoice, max(invoice_date) AS last_invoice,
       (SELECT max(fetched_at) FROM ${board_entries} e WHERE e.mondayapi_code = i.provider) AS last_listed_at
FROM ${valued_invoices} i
WHERE NOT EXISTS (SELECT 1 FROM ${provider_lookup} p WHERE p.mondayapi_code = i.provider)
GROUP BY provider
