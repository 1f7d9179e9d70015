-- The entries of the latest usable response.
SELECT mondayapi_id, mondayapi_code, mondayapi_name
FROM ${board_entries}
WHERE response_no = (SELECT max(response_no) FROM ${usable_responses})
