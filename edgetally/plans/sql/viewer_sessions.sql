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
-- Runs of one client's records for a domain without a silence of over 30 minutes.
, once AS (SELECT DISTINCT topic_partition, log_offset, event_ts, ip, domain, traffic FROM valid)
, marked AS (
    SELECT *, coalesce(event_ts - lag(event_ts) OVER w > INTERVAL 30 MINUTE, true) AS opens
    FROM once WINDOW w AS (PARTITION BY ip, domain ORDER BY event_ts, topic_partition, log_offset)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY ip, domain ORDER BY event_ts, topic_partition, log_offset) AS session
    FROM marked
)
SELECT ip, domain, min(event_ts) AS started, max(event_ts) AS ended, count(*) AS requests, sum(traffic)::BIGINT AS traffic
FROM numbered GROUP BY ip, domain, session
