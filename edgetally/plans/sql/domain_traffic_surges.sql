-- Minutes with over three times the mean of the domain's rows in the hour before.
WITH minutes AS (
WITH parts AS (
    SELECT topic_partition, log_offset, broker_ts, value, string_split(value, chr(9)) AS f
    FROM access_lines
), fields AS (
    SELECT *,
           coalesce(len(f), 0) >= 7 AS has_fields,
           f[3] AS level,
           f[5] AS ip,
           f[6] AS domain,
           CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(f[4], '%Y-%m-%d %H:%M:%S') END AS event_ts,
           CASE WHEN regexp_full_match(trim(f[7], ' '), '[+-]?[0-9]+')
                THEN try_cast(trim(f[7], ' ') AS BIGINT) END AS traffic
    FROM parts
), valid AS (
    SELECT * FROM fields
    WHERE has_fields AND level IN ('M', 'm') AND event_ts IS NOT NULL
      AND event_ts <> TIMESTAMP '1970-01-01 00:00:00' AND traffic IS NOT NULL
)
-- Per-minute traffic counting each (partition, offset) record once.
, once AS (SELECT DISTINCT topic_partition, log_offset, event_ts, domain, traffic FROM valid)
SELECT strftime(date_trunc('minute', event_ts), '%Y-%m-%d %H:%M') AS time, domain, sum(traffic)::BIGINT AS traffic
FROM once GROUP BY 1, 2
), timed AS (
    SELECT *, strptime(time, '%Y-%m-%d %H:%M') AS minute FROM minutes
), seen AS (
    SELECT *, count(*) OVER past AS earlier_minutes, sum(traffic) OVER past AS total
    FROM timed WINDOW past AS (PARTITION BY domain ORDER BY minute
                               RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
)
SELECT time, domain, traffic, total / earlier_minutes AS baseline, earlier_minutes
FROM seen WHERE earlier_minutes >= 10 AND total > 0 AND traffic * earlier_minutes > 3 * total
