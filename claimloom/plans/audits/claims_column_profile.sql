WITH claim_columns (column_name, position, data_type) AS (
    VALUES ('invoiceid', 1, 'bigint'), ('invoiceprovider', 2, 'bigint'),
           ('service_type', 3, 'string'), ('diagnosed_date', 4, 'timestamp_ntz'),
           ('invoice_date', 5, 'timestamp_ntz'), ('encounter_id', 6, 'bigint'),
           ('invoiced_amount', 7, 'double'), ('invoice_linesid', 8, 'bigint'),
           ('invoice_linesprovider', 9, 'bigint'), ('invoice_linesname', 10, 'string'),
           ('quantity', 11, 'double'), ('price', 12, 'double'),
           ('encountersid', 13, 'bigint'), ('encountersprovider', 14, 'bigint'),
           ('encounter_code', 15, 'string'), ('started_on', 16, 'timestamp_ntz'),
           ('member_id', 17, 'bigint'), ('parquetsid', 18, 'bigint'),
           ('status', 19, 'string'), ('card_type', 20, 'string'),
           ('mondayapi_id', 21, 'bigint'), ('mondayapi_name', 22, 'string')
), as_text AS (
    -- Adding 0 makes the two zeros of a double one value.
    SELECT CAST(COLUMNS(*) AS VARCHAR)
    FROM (SELECT * REPLACE (invoiced_amount + 0 AS invoiced_amount, quantity + 0 AS quantity, price + 0 AS price)
          FROM ${claims})
), counts AS (
    SELECT column_name, value, count(*) AS n
    FROM as_text UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY 1, 2
)
SELECT column_name, position, data_type, coalesce(max(n) FILTER (value IS NULL), 0) AS null_rows,
       count(value) AS distinct_values, coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_value_rows
FROM claim_columns LEFT JOIN counts USING (column_name)
GROUP BY 1, 2, 3
