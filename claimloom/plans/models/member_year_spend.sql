-- Each member's spend in a year with a visit, and for 2023 whether the next year's was high.
WITH spending AS (
    SELECT e.member_id, year(i.invoice_date) AS year, sum(i.money) AS spend
    FROM ${valued_invoices} i JOIN encounters e ON e.id = i.encounter_id
    GROUP BY ALL)
SELECT v.member_id, base_year, coalesce(own.spend, 0) AS spend,
       CASE WHEN base_year = 2023 THEN coalesce(later.spend, 0) >= 50000 END AS label
FROM (SELECT DISTINCT member_id, CAST(year(started_on) AS INTEGER) AS base_year FROM encounters) v
LEFT JOIN spending own ON own.member_id = v.member_id AND own.year = base_year
LEFT JOIN spending later ON later.member_id = v.member_id AND later.year = base_year + 1
WHERE v.member_id IS NOT NULL AND base_year IN (2023, 2024)
