WITH listed AS (
    SELECT * FROM ${board_entries} WHERE mondayapi_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY fetch_id, mondayapi_code ORDER BY entry_no) = 1
), marked AS (
    SELECT *, lag(response_no) OVER w IS DISTINCT FROM response_no - 1
              OR lag(mondayapi_name) OVER w IS DISTINCT FROM mondayapi_name AS starts_run
    FROM listed WINDOW w AS (PARTITION BY mondayapi_code ORDER BY response_no)
), runs AS (
    SELECT mondayapi_code, mondayapi_name, arg_min(fetch_id, response_no) AS first_fetch_id,
           min(fetched_at) AS valid_from, max(response_no) AS last_no, CAST(count(*) AS INTEGER) AS responses
    FROM (SELECT *, count_if(starts_run) OVER (PARTITION BY mondayapi_code ORDER BY response_no) AS run FROM marked)
    GROUP BY mondayapi_code, mondayapi_name, run
)
SELECT mondayapi_code, first_fetch_id, mondayapi_name, valid_from, later.fetched_at AS valid_to, responses
FROM runs LEFT JOIN ${usable_responses} later ON later.response_no = runs.last_no + 1
