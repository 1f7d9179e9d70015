WITH refusals AS (SELECT invoice_id, min(decided_on) AS refused_on FROM invoice_outcomes
                  WHERE NOT paid AND decided_on IS NOT NULL GROUP BY 1),
     later AS (SELECT r.invoice_id, r.refused_on, count(o.paid) AS decisions,
                      max(o.decided_on) FILTER (o.paid) AS paid_on
               FROM refusals r
               LEFT JOIN invoice_outcomes o ON o.invoice_id = r.invoice_id AND o.decided_on > r.refused_on
               GROUP BY 1, 2)
SELECT provider, count(*) AS refused, count(*) FILTER (decisions > 0) AS appealed, count(paid_on) AS overturned,
       coalesce(sum(money) FILTER (paid_on IS NOT NULL), 0) AS overturned_amount,
       avg(CAST(paid_on AS DATE) - CAST(refused_on AS DATE)) AS mean_days_to_overturn
FROM later JOIN ${valued_invoices} i ON i.id = later.invoice_id
GROUP BY 1
