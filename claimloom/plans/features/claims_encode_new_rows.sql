WITH claims AS (
    SELECT row_number() OVER () AS row_no, coalesce(invoice_date < '2024-07-01', false) AS older, * FROM ${claims}
), cells AS MATERIALIZED (
    SELECT row_no, older, invoice_linesid, parquetsid, name, label
    FROM claims
    UNPIVOT INCLUDE NULLS (label FOR name IN (service_type, invoice_linesname, mondayapi_name, card_type, status))
), learned AS (
    SELECT name, label, row_number() OVER (PARTITION BY name ORDER BY label) - 1 AS code
    FROM cells WHERE older AND label IS NOT NULL GROUP BY name, label
), encoded AS (
    SELECT c.*, label IS NOT NULL AND l.code IS NULL AS is_unseen,
           CAST(coalesce(l.code, (SELECT count(*) FROM learned WHERE name = c.name)) AS INTEGER) AS code
    FROM cells c LEFT JOIN learned l USING (name, label)
    WHERE NOT older
)
SELECT invoice_linesid, parquetsid,
       max(code) FILTER (name = 'service_type') AS service_type,
       max(code) FILTER (name = 'invoice_linesname') AS invoice_linesname,
       max(code) FILTER (name = 'mondayapi_name') AS mondayapi_name,
       max(code) FILTER (name = 'card_type') AS card_type,
       max(code) FILTER (name = 'status') AS status,
       CAST(count(*) FILTER (is_unseen) AS INTEGER) AS unseen
FROM encoded
GROUP BY row_no, invoice_linesid, parquetsid
