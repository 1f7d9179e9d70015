-- One row per document and top-level key, with the value as JSON.
SELECT doc_id, field, json_extract(body, '/' || replace(replace(field, '~', '~0'), '/', '~1')) AS value
FROM (SELECT doc_id, body, unnest(list_distinct(keys)) AS field FROM ${document_fields})
