SELECT CAST(row_number() OVER (ORDER BY doc_id) AS INTEGER) AS position, doc_id, doc
FROM beneficiaries
WHERE doc_id > 'M'
ORDER BY doc_id
LIMIT 50000
