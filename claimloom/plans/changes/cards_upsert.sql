SELECT *
FROM (SELECT id, beneficiary_id, status, card_type, NULL::TIMESTAMP AS updated_at, 'cards' AS source FROM cards
      UNION ALL
      SELECT id, beneficiary_id, status, card_type, updated_at, 'update' FROM card_updates)
WHERE id IS NOT NULL AND beneficiary_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id, beneficiary_id
    ORDER BY source = 'update' DESC, updated_at DESC NULLS LAST, status DESC NULLS LAST, card_type DESC NULLS LAST) = 1
