SELECT row_number() OVER (ORDER BY doc_id) AS record_no, name, gender, payer_code, id FROM ${extract_records}
