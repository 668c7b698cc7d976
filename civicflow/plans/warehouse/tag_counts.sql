-- Assignments and live contacts per tag.
WITH a AS (
  SELECT e.tag_id, count(*) AS assignments,
         count(DISTINCT CASE WHEN c.is_deleted = 0 THEN e.entity_id END) AS contacts
  FROM entity_tags e LEFT JOIN contacts c ON c.id = e.entity_id
  GROUP BY e.tag_id
)
SELECT t.id AS tag_id, t.name, CAST(coalesce(a.assignments, 0) AS BIGINT) AS assignments,
       CAST(coalesce(a.contacts, 0) AS BIGINT) AS contacts
FROM tags t LEFT JOIN a ON a.tag_id = t.id
