SELECT invoice_linesid,
       CAST(dense_rank() OVER (ORDER BY service_type NULLS LAST) - 1 AS INTEGER) AS service_type,
       invoiced_amount,
       CAST(dense_rank() OVER (ORDER BY invoice_linesname NULLS LAST) - 1 AS INTEGER) AS invoice_linesname,
       quantity,
       CAST(dense_rank() OVER (ORDER BY status NULLS LAST) - 1 AS INTEGER) AS status,
       CAST(dense_rank() OVER (ORDER BY card_type NULLS LAST) - 1 AS INTEGER) AS card_type,
       CAST(dense_rank() OVER (ORDER BY mondayapi_name NULLS LAST) - 1 AS INTEGER) AS mondayapi_name,
       CAST(isodow(diagnosed_date) - 1 AS INTEGER) AS diagnosed_date_day,
       CAST(month(diagnosed_date) AS INTEGER) AS diagnosed_date_month,
       CAST(isodow(invoice_date) - 1 AS INTEGER) AS invoice_date_day,
       CAST(month(invoice_date) AS INTEGER) AS invoice_date_month,
       CAST(isodow(started_on) - 1 AS INTEGER) AS started_on_day,
       CAST(month(started_on) AS INTEGER) AS started_on_month,
       price
FROM ${claims}
