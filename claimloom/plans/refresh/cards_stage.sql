SELECT id, beneficiary_id, status, card_type FROM cards
