-- Constituent relationship rows breaking the history's invariants.
WITH r AS (SELECT * FROM relationships WHERE relationship_type_id = 16),
act AS (SELECT contact_id_a, count(*) AS n FROM r WHERE is_active = 1 GROUP BY contact_id_a),
j AS (
  SELECT r.*, act.n AS n_active, ca.id AS a_id, cb.id AS b_id, cb.is_deleted AS b_deleted
  FROM r
  LEFT JOIN act ON act.contact_id_a = r.contact_id_a
  LEFT JOIN contacts ca ON ca.id = r.contact_id_a
  LEFT JOIN contacts cb ON cb.id = r.contact_id_b
)
SELECT id, 'active_with_end' AS problem, contact_id_a FROM j WHERE is_active = 1 AND end_date IS NOT NULL
UNION ALL SELECT id, 'end_before_start', contact_id_a FROM j WHERE end_date < start_date
UNION ALL SELECT id, 'duplicate_active', contact_id_a FROM j WHERE is_active = 1 AND n_active > 1
UNION ALL SELECT id, 'unknown_contact', contact_id_a FROM j WHERE a_id IS NULL OR b_id IS NULL
UNION ALL SELECT id, 'deleted_constituency', contact_id_a FROM j WHERE b_deleted = 1
