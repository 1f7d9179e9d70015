-- One row per invoice line, card of the member and board entry of the provider.
SELECT c.*, p.mondayapi_id, p.mondayapi_name
FROM ${claims_without_board} c
JOIN ${provider_lookup} p ON p.mondayapi_code = c.invoiceprovider
