-- Claims with the side of the split that each row is on.
SELECT *, CASE WHEN CAST('0x' || md5(CAST(invoice_linesid AS VARCHAR))[:8] AS BIGINT) % 100 < 20
               THEN 'test' ELSE 'train' END AS split
FROM ${claims}
