WITH cells AS (
    SELECT invoice_date >= DATE '2024-07-01' AS is_newer,
           unnest(['service_type', 'invoice_linesname', 'mondayapi_name', 'card_type', 'status',
                   'invoiced_amount', 'quantity', 'price']) AS column_name,
           unnest([service_type, invoice_linesname, mondayapi_name, card_type, status]
                  || [CAST(sign(n) * length(bin(CAST(floor(abs(n)) AS BIGINT))) AS VARCHAR)
                      FOR n IN [CASE WHEN isfinite(x) THEN CAST(x AS DECIMAL(38, 2)) END
                                FOR x IN [invoiced_amount, quantity, price]]]) AS value
    FROM ${claims}
    WHERE invoice_date IS NOT NULL),
shares AS (
    SELECT *, earlier / nullif(sum(earlier) OVER (PARTITION BY column_name), 0) AS earlier_share,
              newer / nullif(sum(newer) OVER (PARTITION BY column_name), 0) AS newer_share
    FROM (SELECT column_name, count(*) FILTER (NOT is_newer) AS earlier, count(*) FILTER (is_newer) AS newer
          FROM cells GROUP BY column_name, value))
SELECT column_name, CAST(sum(earlier) AS BIGINT) AS earlier_rows, CAST(sum(newer) AS BIGINT) AS newer_rows,
       sum(abs(newer_share - earlier_share)) / 2 AS distance,
       coalesce(sum(newer_share) FILTER (earlier = 0), 0) AS unseen_share
FROM shares
GROUP BY 1
