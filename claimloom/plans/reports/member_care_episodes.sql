WITH marked AS (
    SELECT *, coalesce(started_on > lag(started_on) OVER (PARTITION BY member_id ORDER BY started_on, id)
                                    + INTERVAL 30 DAYS, true) AS begins
    FROM encounters WHERE member_id IS NOT NULL AND started_on IS NOT NULL
), numbered AS (
    SELECT *, CAST(count_if(begins) OVER (PARTITION BY member_id ORDER BY started_on, id) AS INTEGER) AS episode_no
    FROM marked
)
SELECT member_id, episode_no, min(started_on) AS first_visit, max(started_on) AS last_visit,
       count(DISTINCT e.id) AS encounters, count(DISTINCT e.provider) AS providers, count(i.id) AS invoices,
       coalesce(sum(money), 0) AS invoiced_total
FROM numbered e LEFT JOIN ${valued_invoices} i ON i.encounter_id = e.id
GROUP BY member_id, episode_no
