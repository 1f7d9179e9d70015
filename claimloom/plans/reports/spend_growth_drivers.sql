WITH cells AS (
    SELECT upper(trim(i.service_type, ' ')) AS service_type,
           CAST(date_trunc('quarter', i.invoice_date) AS DATE) AS quarter_start, lower(trim(l.name, ' ')) AS item,
           sum(l.price * l.quantity) AS value, sum(l.quantity) AS quantity
    FROM invoice_lines l JOIN invoices i ON i.id = l.invoice_id
    WHERE trim(l.name, ' ') <> '' AND i.invoice_date IS NOT NULL
      AND isfinite(l.price) AND isfinite(l.quantity) AND l.price > 0 AND l.quantity > 0
    GROUP BY ALL),
past AS (SELECT * REPLACE (CAST(quarter_start + INTERVAL 3 MONTH AS DATE) AS quarter_start) FROM cells)
SELECT coalesce(c.service_type, p.service_type) AS service_type,
       coalesce(c.quarter_start, p.quarter_start) AS quarter_start,
       sum(c.value) AS line_value, coalesce(sum(p.value), 0) AS previous_value,
       coalesce(sum(c.value) FILTER (p.item IS NULL), 0) AS new_value,
       coalesce(sum(p.value) FILTER (c.item IS NULL), 0) AS dropped_value,
       sum(c.value) FILTER (p.item IS NOT NULL) / sum(c.quantity * p.value / p.quantity) AS price_index,
       sum(c.quantity * p.value / p.quantity) / sum(p.value) FILTER (c.item IS NOT NULL) AS volume_index
FROM cells c FULL JOIN past p
  ON c.service_type IS NOT DISTINCT FROM p.service_type AND c.quarter_start = p.quarter_start AND c.item = p.item
GROUP BY 1, 2
HAVING count(c.item) > 0
