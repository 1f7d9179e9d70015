SELECT invoice_linesid, split, count(*) AS claims_rows FROM ${split_claims} GROUP BY invoice_linesid, split
