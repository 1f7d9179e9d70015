SELECT item, lines, providers, prices[1] AS min_price, prices[(lines + 3) // 4] AS p25,
       prices[(lines + 1) // 2] AS median, prices[(3 * lines + 3) // 4] AS p75, prices[lines] AS max_price, mean_price
FROM (SELECT item, count(*) AS lines, count(DISTINCT provider) AS providers, list(price ORDER BY price) AS prices,
             avg(price) AS mean_price
      FROM ${valued_lines} WHERE item IS NOT NULL AND isfinite(price) AND price > 0 GROUP BY item)
