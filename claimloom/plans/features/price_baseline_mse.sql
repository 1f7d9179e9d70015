WITH cells AS (
    SELECT split, price, predictor, value
    FROM (SELECT *, '' AS overall FROM ${split_claims} WHERE isfinite(price))
    UNPIVOT INCLUDE NULLS (value FOR predictor IN (overall, service_type, invoice_linesname, mondayapi_name))
), means AS (
    SELECT predictor, value, avg(price) AS mean FROM cells WHERE split = 'train' GROUP BY predictor, value
), scored AS (
    SELECT c.predictor, c.price, m.mean IS NULL AND c.predictor <> 'overall' AS fell_back,
           coalesce(m.mean, (SELECT mean FROM means WHERE predictor = 'overall')) AS prediction
    FROM cells c LEFT JOIN means m ON m.predictor = c.predictor AND m.value IS NOT DISTINCT FROM c.value
    WHERE split = 'test'
)
SELECT predictor, count(price) AS test_rows, count(*) FILTER (fell_back) AS fallback_rows,
       avg((price - prediction) ** 2) AS mse
FROM (SELECT unnest(['overall', 'service_type', 'invoice_linesname', 'mondayapi_name']) AS predictor)
LEFT JOIN scored USING (predictor)
GROUP BY predictor
