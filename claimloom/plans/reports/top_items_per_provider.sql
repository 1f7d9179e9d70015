SELECT provider, CAST(row_number() OVER (PARTITION BY provider ORDER BY line_value DESC, item) AS INTEGER) AS rank,
       item, lines, line_value
FROM (SELECT provider, item, count(*) AS lines, sum(line_value) AS line_value
      FROM ${valued_lines} WHERE provider IS NOT NULL AND item IS NOT NULL GROUP BY provider, item)
QUALIFY rank <= 10
