SELECT invoice_linesid, parquetsid, member_id, price, doc_id, name, gender, payer_code
FROM ${claims} c
LEFT JOIN ${member_profiles} p USING (member_id)
