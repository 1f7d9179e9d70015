WITH ending AS (
    SELECT min(last_doc_id) AS last_key FROM ${beneficiaries_page_audit}
    WHERE fetched = 50000 AND written_so_far >= 40000
)
SELECT row_number() OVER (ORDER BY doc_id) AS record_no, *
FROM ${extract_records}
WHERE coalesce(doc_id <= (SELECT last_key FROM ending), true)
