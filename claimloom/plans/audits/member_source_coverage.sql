SELECT e.n IS NOT NULL AS in_encounters, c.n IS NOT NULL AS in_cards, d.n IS NOT NULL AS in_documents,
       count(*) AS members, CAST(coalesce(sum(e.n), 0) AS BIGINT) AS encounter_rows,
       CAST(coalesce(sum(c.n), 0) AS BIGINT) AS card_rows, CAST(coalesce(sum(d.n), 0) AS BIGINT) AS documents
FROM (SELECT member_id, count(*) AS n FROM encounters WHERE member_id IS NOT NULL GROUP BY 1) e
FULL JOIN (SELECT beneficiary_id AS member_id, count(*) AS n FROM cards WHERE beneficiary_id IS NOT NULL GROUP BY 1) c
    USING (member_id)
FULL JOIN (SELECT member_id, count(*) AS n FROM ${document_fields} WHERE member_id IS NOT NULL GROUP BY 1) d
    USING (member_id)
GROUP BY 1, 2, 3
