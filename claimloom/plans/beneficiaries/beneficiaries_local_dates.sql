WITH parts AS (
    SELECT doc_id, field, CASE WHEN json_type(value) = 'VARCHAR' THEN json_extract_string(value, '$') END AS text_value,
           CASE WHEN json_type(value, '$._seconds') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(value, '$._seconds') AS BIGINT) END AS seconds,
           CASE WHEN json_type(value, '$._nanoseconds') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(value, '$._nanoseconds') AS BIGINT) END AS nanoseconds
    FROM ${document_values}
    WHERE contains(field, 'DATE') AND json_type(value) <> 'NULL'
), instants AS (
    SELECT *, timezone('Europe/Berlin', timezone('UTC', utc)) AS local_time
    FROM (SELECT *, CASE WHEN seconds BETWEEN 0 AND 4000000000 AND nanoseconds BETWEEN 0 AND 999999999
                         THEN make_timestamp(seconds * 1000000 + nanoseconds // 1000) END AS utc
          FROM parts)
)
SELECT doc_id, field,
       CASE WHEN utc IS NOT NULL THEN 'instant' WHEN text_value IS NOT NULL THEN 'text'
            ELSE 'unconvertible' END AS kind,
       local_time, CAST(date_diff('minute', utc, local_time) AS INTEGER) AS offset_minutes, text_value
FROM instants
