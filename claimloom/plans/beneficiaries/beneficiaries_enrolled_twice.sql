WITH people AS (
    SELECT doc_id, member_id, trim(regexp_replace(lower(name), '[ \t\r\n]+', ' ', 'g'), ' ') AS person,
           json_extract_string(body, '$.birth_date') AS born
    FROM ${document_fields}
    WHERE json_type(body, '$.name') = 'VARCHAR' AND json_type(body, '$.birth_date') = 'VARCHAR'
)
SELECT doc_id, member_id, min(doc_id) OVER w AS first_doc_id, count(*) OVER w AS documents,
       count(DISTINCT member_id) OVER w AS member_ids
FROM people
WHERE person <> '' AND born <> ''
WINDOW w AS (PARTITION BY person, born)
QUALIFY documents > 1
