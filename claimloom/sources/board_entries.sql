-- Every entry of every usable response, with the columns of the provider lookup.
SELECT *,
       CASE WHEN regexp_full_match(id_text, '[+-]?[0-9]{1,18}') THEN CAST(id_text AS BIGINT) END AS mondayapi_id,
       CASE WHEN regexp_full_match(code_text, '[+-]?[0-9]{1,18}') THEN CAST(code_text AS BIGINT) END AS mondayapi_code,
       json_extract_string(entry, '$.column_values[0].text') AS mondayapi_name
FROM (SELECT *, trim(json_extract_string(entry, '$.id'), ' ') AS id_text,
                trim(json_extract_string(entry, '$.name'), ' ') AS code_text
      FROM (SELECT fetch_id, fetched_at, response_no, unnest(entries) AS entry,
                   CAST(unnest(range(len(entries))) AS INTEGER) AS entry_no
            FROM (SELECT *, json_extract(items, '$[*]') AS entries FROM ${usable_responses})))
