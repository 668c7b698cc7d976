-- Per endpoint: responses, keys fetched, succeeded, only failed, retried.
WITH k AS (
  SELECT endpoint, CASE WHEN endpoint = 'profile' THEN slug ELSE CAST(member_id AS VARCHAR) END AS key,
         status = 200 AND body IS NOT NULL AND length(body) > 0 AS ok
  FROM responses
),
pk AS (SELECT endpoint, key, count(*) AS n, bool_or(ok) AS any_ok FROM k WHERE key IS NOT NULL GROUP BY ALL),
pe AS (SELECT endpoint, count(*) AS keys, count(*) FILTER (WHERE any_ok) AS ok_keys,
              count(*) FILTER (WHERE NOT any_ok) AS failed_keys, count(*) FILTER (WHERE n > 1) AS retried_keys
       FROM pk GROUP BY endpoint),
pr AS (SELECT endpoint, count(*) AS responses, max(fetched_at) AS last_fetched_at FROM responses GROUP BY endpoint)
SELECT pr.endpoint, CAST(pr.responses AS BIGINT) AS responses, CAST(coalesce(keys, 0) AS BIGINT) AS keys,
       CAST(coalesce(ok_keys, 0) AS BIGINT) AS ok_keys, CAST(coalesce(failed_keys, 0) AS BIGINT) AS failed_keys,
       CAST(coalesce(retried_keys, 0) AS BIGINT) AS retried_keys, pr.last_fetched_at
FROM pr LEFT JOIN pe ON pr.endpoint = pe.endpoint
