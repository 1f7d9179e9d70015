SELECT date_trunc('hour', changed_at) AS hour_start, count(*) AS changes,
       count(*) FILTER (op = 'I') AS inserts, count(*) FILTER (op = 'U') AS updates,
       count(*) FILTER (op = 'D') AS deletes, count(*) FILTER (delay > 3600) AS late, max(delay) AS max_delay_seconds
FROM (SELECT DISTINCT change_id, op, changed_at,
             CAST(floor((epoch_us(received_at) - epoch_us(changed_at)) / 1e6) AS BIGINT) AS delay
      FROM invoice_changes)
GROUP BY 1
