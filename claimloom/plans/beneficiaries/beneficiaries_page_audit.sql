SELECT *, CAST(sum(written) OVER (ORDER BY page_no) AS BIGINT) AS written_so_far
FROM (SELECT page_no, min(doc_id) AS first_doc_id, max(doc_id) AS last_doc_id, count(*) AS fetched,
             count(*) FILTER (skip_reason IS NULL) AS written,
             count(*) FILTER (skip_reason = 'null') AS skipped_null,
             count(*) FILTER (skip_reason = 'value') AS skipped_value
      FROM (SELECT *, (row_number() OVER (ORDER BY doc_id) - 1) // 50000 AS page_no FROM ${document_fields})
      GROUP BY page_no)
