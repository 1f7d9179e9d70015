WITH responses AS (
    SELECT fetch_id, CASE WHEN json_valid(body) THEN json_extract(body, '$.data.boards[*]') END AS boards
    FROM board_responses
), boards AS (
    SELECT fetch_id, unnest(range(len(boards))) AS board_no, json_extract(unnest(boards), '$.items[*]') AS entries
    FROM responses
), entries AS (
    SELECT *, json_extract(entry, '$.column_values[*]') AS cells
    FROM (SELECT fetch_id, board_no, unnest(range(len(entries))) AS entry_no, unnest(entries) AS entry FROM boards)
), cells AS (
    SELECT fetch_id, board_no, entry_no, entry, unnest(range(len(cells))) AS cell_no, unnest(cells) AS cell FROM entries
)
SELECT fetch_id, CAST(board_no AS INTEGER) AS board_no, CAST(entry_no AS INTEGER) AS entry_no,
       CAST(cell_no AS INTEGER) AS cell_no,
       json_extract_string(entry, '$.id') AS entry_id, json_extract_string(entry, '$.name') AS entry_name,
       json_extract_string(cell, '$.id') AS cell_id, json_extract_string(cell, '$.title') AS title,
       json_extract_string(cell, '$.type') AS cell_type, json_extract_string(cell, '$.text') AS cell_text
FROM cells
