-- Live constituents per constituency contact.
WITH m AS (
  SELECT r.* FROM relationships r
  WHERE r.relationship_type_id = 16 AND r.is_active = 1
    AND EXISTS (SELECT 1 FROM contacts c WHERE c.id = r.contact_id_a AND c.is_deleted = 0)
)
SELECT m.contact_id_b, c.display_name AS name,
       CAST(count(DISTINCT m.contact_id_a) AS BIGINT) AS constituents, CAST(count(*) AS BIGINT) AS rows
FROM m LEFT JOIN contacts c ON c.id = m.contact_id_b
GROUP BY m.contact_id_b, c.display_name
