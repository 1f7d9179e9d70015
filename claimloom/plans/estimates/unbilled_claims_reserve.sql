WITH billing AS (
    SELECT CASE WHEN kind IN ('OUTPATIENT', 'INPATIENT', 'PHARMACY', 'LABORATORY', 'DENTAL', 'OPTICAL') THEN kind
                ELSE 'OTHER' END AS service_type,
           visit_month, money, CAST(date_trunc('month', greatest(invoice_date, entered_at)) AS DATE) AS month,
           greatest(date_diff('month', visit_month, month), 0) AS delay,
           date_diff('month', visit_month, DATE '2024-12-01') AS age
    FROM (SELECT upper(trim(i.service_type, ' ')) AS kind, i.money,
                 (SELECT min(entered_at) FROM invoice_entries WHERE invoice_id = i.id) AS entered_at, i.invoice_date,
                 CAST(date_trunc('month', e.started_on) AS DATE) AS visit_month
          FROM ${valued_invoices} i JOIN encounters e ON e.id = i.encounter_id)
    WHERE visit_month <= DATE '2024-12-01' AND month <= DATE '2024-12-01'),
factors AS (
    SELECT service_type, step, CAST(sum(money) FILTER (delay <= step) AS DOUBLE) AS basis,
           CASE WHEN basis > 0 THEN CAST(sum(money) FILTER (delay <= step + 1) AS DOUBLE) / basis ELSE 1 END AS factor
    FROM (SELECT *, unnest(range(age)) AS step FROM billing)
    GROUP BY 1, 2)
SELECT service_type, visit_month, billed, growth, billed * (growth - 1) AS reserve
FROM (SELECT *, (SELECT coalesce(product(factor), 1) FROM factors f
                 WHERE f.service_type = b.service_type AND f.step >= b.age) AS growth
      FROM (SELECT service_type, visit_month, age, sum(money) AS billed FROM billing GROUP BY ALL) b)
