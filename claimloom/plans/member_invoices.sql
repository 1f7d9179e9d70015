-- The invoices whose encounter is known and names a member.
SELECT i.*, e.member_id
FROM ${valued_invoices} i JOIN encounters e ON e.id = i.encounter_id
WHERE e.member_id IS NOT NULL
