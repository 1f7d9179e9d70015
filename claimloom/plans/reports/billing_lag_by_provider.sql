SELECT provider, count(*) AS invoices, count(*) FILTER (lag < 0) AS early, count(*) FILTER (lag > 30) AS late,
       avg(lag) AS mean_days, list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_days,
       list(lag ORDER BY lag)[(9 * count(*) + 9) // 10] AS p90_days
FROM (SELECT i.provider, CAST(date_diff('day', e.started_on, i.invoice_date) AS INTEGER) AS lag
      FROM invoices i JOIN encounters e ON e.id = i.encounter_id)
WHERE lag IS NOT NULL
GROUP BY provider
