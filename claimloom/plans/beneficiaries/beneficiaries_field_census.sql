SELECT field, json_type, count(*) AS documents,
       CAST((SELECT count(*) FROM beneficiaries) - sum(count(*)) OVER (PARTITION BY field) AS BIGINT) AS missing,
       min(doc_id) AS first_doc_id
FROM (SELECT doc_id, field,
             CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
                  WHEN json_type(value) IN ('BOOLEAN', 'OBJECT', 'ARRAY', 'NULL') THEN lower(json_type(value))
                  ELSE 'number' END AS json_type
      FROM ${document_values})
GROUP BY field, json_type
