WITH members AS (
    SELECT member_id, count(*) AS invoices, sum(money) AS spend FROM ${member_invoices} GROUP BY member_id
), ranked AS (
    SELECT *, CAST(1 + 10 * (row_number() OVER (ORDER BY spend DESC, member_id) - 1) // count(*) OVER () AS INTEGER)
              AS decile
    FROM members
)
SELECT decile, count(*) AS members, CAST(sum(invoices) AS BIGINT) AS invoices,
       min(spend) AS min_spend, max(spend) AS max_spend, sum(spend) AS total_spend,
       CAST(sum(sum(spend)) OVER (ORDER BY decile) AS DOUBLE) / nullif(sum(sum(spend)) OVER (), 0) AS cumulative_share
FROM ranked
GROUP BY decile
