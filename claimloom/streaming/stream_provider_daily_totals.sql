SELECT provider, CAST(invoice_date AS DATE) AS day, count(*) AS invoices, sum(money) AS invoiced_total,
       count(*) FILTER (amount < 0) AS credit_notes
FROM ${valued_invoices}
WHERE invoice_date IS NOT NULL
GROUP BY 1, 2
