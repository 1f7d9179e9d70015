WITH judged AS (
    SELECT provider, money,
           CASE WHEN EXISTS (SELECT 1 FROM invoice_outcomes WHERE invoice_id = i.id AND paid) THEN 'paid'
                WHEN EXISTS (SELECT 1 FROM invoice_outcomes WHERE invoice_id = i.id AND NOT paid) THEN 'refused'
                ELSE 'open' END AS state
    FROM ${valued_invoices} i
)
SELECT provider, count(*) FILTER (state = 'paid') AS paid, count(*) FILTER (state = 'refused') AS refused,
       count(*) FILTER (state = 'open') AS open,
       coalesce(sum(money) FILTER (state = 'paid'), 0) AS paid_amount,
       coalesce(sum(money) FILTER (state = 'refused'), 0) AS refused_amount,
       coalesce(sum(money) FILTER (state = 'open'), 0) AS open_amount,
       paid / nullif(paid + refused, 0) AS paid_rate
FROM judged
GROUP BY provider
