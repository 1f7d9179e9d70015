-- Each invoice in claims, once, with its member and its number of lines.
SELECT i.*, c.member_id, c.lines
FROM (SELECT invoiceid, member_id, count(DISTINCT invoice_linesid) AS lines FROM ${claims} GROUP BY ALL) c
JOIN ${valued_invoices} i ON i.id = c.invoiceid
