-- Invoices with their amount in cents: null in `amount` and 0 in `money` unless it is finite.
SELECT *, coalesce(amount, 0) AS money, CAST(date_trunc('month', invoice_date) AS DATE) AS month
FROM (SELECT *, CASE WHEN isfinite(invoiced_amount) THEN CAST(invoiced_amount AS DECIMAL(38, 2)) END AS amount
      FROM invoices)
