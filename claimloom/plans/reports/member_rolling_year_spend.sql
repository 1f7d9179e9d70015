SELECT id AS invoice_id, member_id, CAST(invoice_date AS DATE) AS invoice_day,
       count(*) OVER w AS year_invoices, sum(money) OVER w AS year_amount
FROM ${member_invoices}
WHERE invoice_date IS NOT NULL
WINDOW w AS (PARTITION BY member_id ORDER BY CAST(invoice_date AS DATE) RANGE INTERVAL 364 DAYS PRECEDING)
