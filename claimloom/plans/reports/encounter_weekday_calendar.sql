SELECT CAST(date_trunc('month', started_on) AS DATE) AS month,
       count(*) FILTER (isodow(started_on) = 1) AS mon, count(*) FILTER (isodow(started_on) = 2) AS tue,
       count(*) FILTER (isodow(started_on) = 3) AS wed, count(*) FILTER (isodow(started_on) = 4) AS thu,
       count(*) FILTER (isodow(started_on) = 5) AS fri, count(*) FILTER (isodow(started_on) = 6) AS sat,
       count(*) FILTER (isodow(started_on) = 7) AS sun, count(*) AS total, count(DISTINCT member_id) AS members
FROM encounters
WHERE started_on IS NOT NULL
GROUP BY 1
