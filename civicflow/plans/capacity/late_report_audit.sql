-- Late and repeated deliveries per host.
WITH d AS (SELECT host, count(*) AS pairs FROM (SELECT DISTINCT host, reported_at, report FROM disk_reports) GROUP BY host)
SELECT r.host, CAST(count(*) AS BIGINT) AS reports,
       CAST(count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(reported_at) > 3600000000) AS BIGINT) AS late,
       CAST(count(*) - any_value(d.pairs) AS BIGINT) AS repeated,
       CAST(max(floor((epoch_us(received_at) - epoch_us(reported_at)) / 1000000)) AS BIGINT) AS max_delay_seconds
FROM disk_reports r JOIN d ON d.host = r.host
GROUP BY r.host
