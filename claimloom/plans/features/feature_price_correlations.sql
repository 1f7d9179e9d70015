WITH features AS (
    SELECT unnest(['service_type', 'invoiced_amount', 'invoice_linesname', 'quantity', 'status', 'card_type',
                   'mondayapi_name', 'diagnosed_date_day', 'diagnosed_date_month', 'invoice_date_day',
                   'invoice_date_month', 'started_on_day', 'started_on_month']) AS feature
), pairs AS (
    SELECT *
    FROM (SELECT CAST(COLUMNS(* EXCLUDE invoice_linesid) AS DOUBLE) FROM ${claims_feature_table})
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE price)))
    WHERE isfinite(value) AND isfinite(price)
)
SELECT feature, count(value) AS pairs, avg(value) AS mean, stddev_samp(value) AS stddev,
       CASE WHEN min(value) < max(value) AND min(price) < max(price) THEN corr(value, price) END AS correlation
FROM features LEFT JOIN pairs USING (feature)
GROUP BY feature
