SELECT e.member_id, e.provider, e.encounter_code, CAST(e.started_on AS DATE) AS day,
       min(e.id) AS first_encounter_id, count(DISTINCT e.id) AS encounters,
       count(DISTINCT i.encounter_id) AS billed_encounters, coalesce(sum(i.money), 0) AS invoiced_total
FROM encounters e LEFT JOIN ${valued_invoices} i ON i.encounter_id = e.id
WHERE e.member_id IS NOT NULL AND e.provider IS NOT NULL AND e.encounter_code <> '' AND e.started_on IS NOT NULL
GROUP BY 1, 2, 3, 4
HAVING count(DISTINCT e.id) > 1
