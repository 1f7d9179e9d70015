-- The kept documents with the standard fields as an extract writes them.
SELECT doc_id,
       CASE WHEN list_contains(keys, 'name') THEN coalesce(name, '') ELSE 'Null' END AS name,
       CASE WHEN list_contains(keys, 'gender') THEN coalesce(gender, '') ELSE 'Null' END AS gender,
       CASE WHEN list_contains(keys, 'payer_code') THEN coalesce(payer_code, '') ELSE 'Null' END AS payer_code,
       CASE WHEN list_contains(keys, 'id') THEN coalesce(id, '') ELSE 'Null' END AS id
FROM ${document_fields}
WHERE skip_reason IS NULL
