SELECT upper(trim(card_type, ' ')) AS card_type, upper(trim(status, ' ')) AS status, count(*) AS claims_rows,
       count(DISTINCT parquetsid) AS cards, count(DISTINCT member_id) AS members,
       fsum(CAST(l.line_value AS DOUBLE) / copies) AS shared_value
FROM (SELECT *, count(*) OVER (PARTITION BY invoice_linesid) AS copies FROM ${claims}) c
JOIN ${valued_lines} l ON l.id = c.invoice_linesid
GROUP BY 1, 2
