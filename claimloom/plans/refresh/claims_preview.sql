SELECT * FROM ${claims} ORDER BY invoice_date DESC NULLS LAST, COLUMNS(*) NULLS FIRST LIMIT 5
