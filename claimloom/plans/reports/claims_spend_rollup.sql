SELECT CAST(3 - grouping(month) - grouping(service_type) - grouping(provider) AS INTEGER) AS level,
       month, service_type, provider, count(*) AS invoices, CAST(coalesce(sum(lines), 0) AS BIGINT) AS lines,
       count(DISTINCT member_id) AS members, coalesce(sum(money), 0) AS invoiced_total
FROM (SELECT * REPLACE (upper(trim(service_type, ' ')) AS service_type) FROM ${claimed_invoices})
GROUP BY ROLLUP (month, service_type, provider)
