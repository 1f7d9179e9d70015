WITH RECURSIVE holdings AS (
    SELECT DISTINCT id, beneficiary_id AS member_id FROM cards WHERE id IS NOT NULL AND beneficiary_id IS NOT NULL
), reached (member_id, other) AS (
    SELECT member_id, member_id FROM holdings
    UNION
    SELECT r.member_id, b.member_id
    FROM reached r JOIN holdings a ON a.member_id = r.other JOIN holdings b ON b.id = a.id
)
SELECT r.member_id, min(other) AS group_id, count(DISTINCT other) AS group_members, count(DISTINCT h.id) AS group_cards
FROM reached r JOIN holdings h ON h.member_id = r.other
GROUP BY r.member_id
