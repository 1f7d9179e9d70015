-- Each beneficiary document with its usual fields as text, its member and whether extracts keep it.
SELECT *,
       json_keys(body) AS keys,
       json_extract_string(body, '$.name') AS name,
       json_extract_string(body, '$.gender') AS gender,
       json_extract_string(body, '$.payer_code') AS payer_code,
       json_extract_string(body, '$.id') AS id,
       CASE WHEN regexp_full_match(trim(json_extract_string(body, '$.id'), ' '), '[0-9]{1,18}')
            THEN CAST(trim(json_extract_string(body, '$.id'), ' ') AS BIGINT) END AS member_id,
       CASE WHEN json_type(body, '$.TO_SKIP') = 'NULL' THEN 'null'
            WHEN json_extract_string(body, '$.TO_SKIP') = 'VALUE_TO_SKIP' THEN 'value' END AS skip_reason
FROM (SELECT doc_id,
             CASE WHEN NOT json_valid(doc) THEN '{}' WHEN json_type(doc) = 'OBJECT' THEN doc ELSE '{}' END AS body
      FROM beneficiaries)
