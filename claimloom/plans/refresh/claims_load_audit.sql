WITH staged_cards AS ${cards_stage}, providers AS ${provider_lookup}, claims AS ${claims}
SELECT 'cards' AS table_name, count(*) AS row_count,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM staged_cards)) AS distinct_rows, 4 AS column_count
FROM staged_cards
UNION ALL
SELECT 'providers', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM providers)), 3 FROM providers
UNION ALL
SELECT unnest(['claims', 'warehouse']), count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM claims)), 22
FROM claims
