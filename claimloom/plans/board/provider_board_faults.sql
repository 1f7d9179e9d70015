WITH entries AS ${board_entries}
SELECT fetch_id, -1 AS entry_no, 'unusable' AS fault
FROM board_responses WHERE fetch_id NOT IN (SELECT fetch_id FROM ${usable_responses})
UNION ALL
SELECT fetch_id, entry_no, 'bad_id' FROM entries WHERE mondayapi_id IS NULL AND id_text <> ''
UNION ALL
SELECT fetch_id, entry_no, 'bad_code' FROM entries WHERE mondayapi_code IS NULL AND code_text <> ''
UNION ALL
SELECT fetch_id, entry_no, 'blank_code' FROM entries WHERE coalesce(code_text, '') = ''
UNION ALL
SELECT fetch_id, entry_no, 'no_cell' FROM entries WHERE coalesce(json_array_length(entry, '$.column_values'), 0) = 0
UNION ALL
SELECT fetch_id, entry_no, 'repeated_code' FROM entries e
WHERE EXISTS (SELECT 1 FROM entries earlier
              WHERE earlier.fetch_id = e.fetch_id AND earlier.mondayapi_code = e.mondayapi_code
                AND earlier.entry_no < e.entry_no)
