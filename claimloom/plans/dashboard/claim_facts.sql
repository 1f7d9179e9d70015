-- The facts with the values of their dimensions. The keys are numbered freely, and so are left out.
SELECT invoice_linesid, invoiceid, invoice_date, service_type, quantity, price, invoiceprovider AS provider,
       mondayapi_name, member_id, gender, payer_code, nullif(lower(trim(invoice_linesname, ' ')), '') AS item
FROM ${claims_one_row_per_line} LEFT JOIN ${member_profiles} USING (member_id)
