SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, rebuilt, count(*) AS claims_rows,
       count(DISTINCT invoiceid) AS invoices,
       sum(CAST(CASE WHEN isfinite(price) THEN price ELSE 0 END AS DECIMAL(38, 2))) AS price_total
FROM (SELECT *, false AS rebuilt FROM ${claims}
      WHERE invoice_date IS NULL OR invoice_date < '2024-10-01' OR invoice_date >= '2025-01-01'
      UNION ALL
      SELECT *, true FROM ${claims_incremental_refresh}
      WHERE invoice_date >= '2024-10-01' AND invoice_date < '2025-01-01')
GROUP BY ALL
