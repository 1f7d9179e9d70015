SELECT * FROM ${claims}
