-- Party changes between successive usable member fetches.
WITH u AS (
  SELECT member_id, id, fetched_at, TRY_CAST(json_extract(body, '$.value.latestParty.id') AS BIGINT) AS party_id
  FROM responses
  WHERE endpoint = 'member' AND status = 200 AND json_valid(body) AND json_type(body, '$.value') = 'OBJECT' AND member_id IS NOT NULL
),
s AS (
  SELECT *, lag(party_id) OVER w AS prev, row_number() OVER w AS rn
  FROM u WINDOW w AS (PARTITION BY member_id ORDER BY fetched_at, id)
)
SELECT member_id, fetched_at AS changed_at, prev AS from_party_id, party_id AS to_party_id
FROM s WHERE rn > 1 AND prev IS DISTINCT FROM party_id
