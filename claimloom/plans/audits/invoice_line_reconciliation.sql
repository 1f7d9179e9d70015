WITH compared AS (
    SELECT i.id AS invoice_id, i.provider, count(l.id) AS lines, i.amount, coalesce(sum(l.line_value), 0) AS line_total
    FROM ${valued_invoices} i LEFT JOIN ${valued_lines} l ON l.invoice_id = i.id
    GROUP BY i.id, i.provider, i.amount
), judged AS (
    SELECT *, CAST(amount AS DECIMAL(38, 4)) - line_total AS difference,
           CASE WHEN lines = 0 THEN 'no_lines' WHEN amount IS NULL THEN 'no_amount'
                WHEN difference > 0.01 THEN 'over' WHEN difference < -0.01 THEN 'under' END AS problem
    FROM compared
)
SELECT invoice_id, provider, problem, lines, amount, line_total, difference FROM judged WHERE problem IS NOT NULL
