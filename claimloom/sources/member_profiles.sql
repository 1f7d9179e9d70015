-- The document with the smallest key of each member.
SELECT member_id, doc_id, name, gender, payer_code
FROM ${document_fields}
WHERE member_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY doc_id) = 1
