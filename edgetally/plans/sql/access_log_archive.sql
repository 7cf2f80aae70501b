-- All records that parse, each once, with every field.
WITH parts AS (
    SELECT DISTINCT topic_partition, log_offset, broker_ts, value, string_split(value, chr(9)) AS f FROM access_lines
), fields AS (
    SELECT *, CASE WHEN regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN try_strptime(f[4], '%Y-%m-%d %H:%M:%S') END AS event_ts,
           CASE WHEN regexp_full_match(trim(f[7], ' '), '[+-]?[0-9]+')
                THEN try_cast(trim(f[7], ' ') AS BIGINT) END AS traffic
    FROM parts WHERE len(f) >= 7
)
SELECT strftime(event_ts, '%Y-%m-%d') AS day, topic_partition, log_offset, broker_ts, event_ts,
       f[1] AS app, f[2] AS country, f[3] AS level, f[5] AS ip, f[6] AS domain, traffic
FROM fields WHERE event_ts IS NOT NULL AND (traffic IS NOT NULL OR f[3] NOT IN ('M', 'm'))
