SELECT * FROM ${claims_without_board}
