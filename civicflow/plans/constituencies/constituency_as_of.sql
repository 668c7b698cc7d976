-- Constituencies in force on 2020-06-30.
SELECT contact_id_a, contact_id_b, CAST(count(*) AS BIGINT) AS n_rows
FROM relationships
WHERE relationship_type_id = 16
  AND (start_date IS NULL OR start_date <= DATE '2020-06-30')
  AND ((end_date IS NULL AND is_active = 1) OR end_date > DATE '2020-06-30')
GROUP BY contact_id_a, contact_id_b
