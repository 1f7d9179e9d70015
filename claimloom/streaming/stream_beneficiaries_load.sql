SELECT doc_id, name, gender, payer_code, id,
       list_sort(list_distinct([key FOR key IN keys IF key NOT IN ('name', 'gender', 'payer_code', 'id')]))
           AS other_keys
FROM ${document_fields}
WHERE skip_reason IS NULL
