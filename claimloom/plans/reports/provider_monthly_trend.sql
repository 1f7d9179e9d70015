WITH dated AS (
    SELECT * FROM ${valued_invoices} WHERE provider IS NOT NULL AND month IS NOT NULL
), calendar AS (
    SELECT provider, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM dated GROUP BY provider
), billed AS (
    SELECT provider, month, count(id) AS invoices, coalesce(sum(money), 0) AS amount
    FROM calendar LEFT JOIN dated USING (provider, month) GROUP BY provider, month
)
SELECT *, amount - lag(amount) OVER (PARTITION BY provider ORDER BY month) AS change,
       sum(amount) OVER (PARTITION BY provider ORDER BY month ROWS 2 PRECEDING) AS three_month_amount,
       CAST(amount AS DOUBLE) / nullif(sum(amount) OVER (PARTITION BY month), 0) AS share
FROM billed
