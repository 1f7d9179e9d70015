SELECT doc_id, name, gender, payer_code, id, CAST(coalesce(filled, 0) AS INTEGER) AS filled_fields
FROM ${document_fields}
LEFT JOIN (SELECT doc_id, count(*) AS filled FROM ${document_values} WHERE json_type(value) <> 'NULL' GROUP BY doc_id)
USING (doc_id)
