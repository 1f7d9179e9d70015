-- CSV has one form for null and the empty string; both come back as null.
SELECT * REPLACE (nullif(service_type, '') AS service_type, nullif(invoice_linesname, '') AS invoice_linesname,
                  nullif(encounter_code, '') AS encounter_code, nullif(status, '') AS status,
                  nullif(card_type, '') AS card_type, nullif(mondayapi_name, '') AS mondayapi_name)
FROM ${claims}
