-- The responses that hold an array of entries, numbered in the order of fetching.
SELECT fetch_id, fetched_at, items, row_number() OVER (ORDER BY fetched_at, fetch_id) AS response_no
FROM (SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.data.boards[0].items') END AS items
      FROM board_responses)
WHERE json_type(items) = 'ARRAY'
