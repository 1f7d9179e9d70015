WITH covered AS (
    SELECT *, count(*) OVER (PARTITION BY provider) AS provider_invoices,
           CASE WHEN EXISTS (SELECT 1 FROM cards
                             WHERE beneficiary_id = i.member_id AND upper(trim(status, ' ')) = 'ACTIVE') THEN 'active'
                WHEN EXISTS (SELECT 1 FROM cards WHERE beneficiary_id = i.member_id) THEN 'inactive'
                ELSE 'no_card' END AS cover
    FROM ${member_invoices} i
)
SELECT provider, cover, count(DISTINCT member_id) AS members, count(*) AS invoices, sum(money) AS invoiced_total,
       count(*) / max(provider_invoices) AS provider_share
FROM covered
WHERE cover <> 'active'
GROUP BY provider, cover
