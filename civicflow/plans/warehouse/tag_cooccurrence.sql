WITH live AS (SELECT id FROM contacts WHERE is_deleted = 0),
held AS (
  SELECT DISTINCT e.entity_id, e.tag_id FROM entity_tags e
  WHERE e.entity_id IN (SELECT id FROM live) AND e.tag_id IN (SELECT id FROM tags)
),
sizes AS (SELECT t.id, t.name, count(*) AS n FROM held h JOIN tags t ON t.id = h.tag_id GROUP BY ALL)
SELECT a.id AS tag_a, b.id AS tag_b, a.name AS name_a, b.name AS name_b, a.n AS contacts_a, b.n AS contacts_b,
       count(*) AS together, count(*) * (SELECT count(*) FROM live)::DOUBLE / (a.n * b.n) AS lift
FROM held x JOIN held y ON x.entity_id = y.entity_id AND x.tag_id < y.tag_id
JOIN sizes a ON a.id = x.tag_id JOIN sizes b ON b.id = y.tag_id
GROUP BY a.id, b.id, a.name, b.name, a.n, b.n
