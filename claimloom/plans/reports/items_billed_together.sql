WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY item) AS invoices
    FROM (SELECT DISTINCT invoice_id, item FROM ${valued_lines} WHERE invoice_id IS NOT NULL AND item IS NOT NULL)
)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS together, a.invoices AS invoices_a, b.invoices AS invoices_b,
       count(*) * (SELECT count(DISTINCT invoice_id) FROM contents) / (a.invoices * b.invoices) AS lift
FROM contents a JOIN contents b ON a.invoice_id = b.invoice_id AND a.item < b.item
GROUP BY a.item, b.item, a.invoices, b.invoices
HAVING count(*) >= 5
