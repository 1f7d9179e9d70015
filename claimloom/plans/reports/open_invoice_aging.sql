SELECT provider,
       CASE WHEN age <= 30 THEN '1-30' WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90'
            WHEN age <= 180 THEN '91-180' WHEN age > 180 THEN 'older' ELSE 'undated' END AS age_band,
       count(*) AS invoices, sum(money) AS invoiced_total, CAST(max(age) AS INTEGER) AS oldest_days
FROM (SELECT *, DATE '2025-01-01' - CAST(invoice_date AS DATE) AS age FROM ${valued_invoices}) i
WHERE (age IS NULL OR age > 0) AND NOT EXISTS (
    SELECT 1 FROM invoice_outcomes o
    WHERE o.invoice_id = i.id AND o.paid IS NOT NULL AND (o.decided_on IS NULL OR o.decided_on < DATE '2025-01-01'))
GROUP BY 1, 2
