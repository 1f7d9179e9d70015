SELECT nullif(trim(p.payer_code, ' '), '') AS payer_code,
       CASE WHEN upper(trim(p.gender, ' ')) IN ('F', 'FEMALE') THEN 'F'
            WHEN upper(trim(p.gender, ' ')) IN ('M', 'MALE') THEN 'M' ELSE 'U' END AS gender,
       count(DISTINCT member_id) AS members, count(*) AS invoices, sum(money) AS invoiced_total
FROM ${claimed_invoices} i LEFT JOIN ${member_profiles} p USING (member_id)
GROUP BY 1, 2
