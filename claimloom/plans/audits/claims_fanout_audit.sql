SELECT copies, count(*) AS lines, count(DISTINCT member_id) AS members, copies * count(*) AS claims_rows,
       sum(line_value) AS true_value, CAST(sum(line_value) * (copies - 1) AS DECIMAL(38, 4)) AS excess_value
FROM (SELECT invoice_linesid, member_id, count(*) AS copies FROM ${claims} GROUP BY 1, 2) c
JOIN ${valued_lines} l ON l.id = c.invoice_linesid
GROUP BY copies
