SELECT doc_id, CASE WHEN doc_id < 'U' THEN 1 ELSE 2 END AS run_no, name, gender, payer_code, id FROM ${extract_records}
