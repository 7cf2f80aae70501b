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
), heard AS (
    SELECT DISTINCT lower(domain) AS domain, date_trunc('minute', event_ts) AS minute FROM valid
), minutes AS (
    SELECT unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS minute FROM heard
), domains AS (
    SELECT DISTINCT lower(trim(domain, ' ')) AS domain FROM domain_owners WHERE domain IS NOT NULL
), silent AS (
    SELECT d.domain, m.minute,
           m.minute - to_minutes(row_number() OVER (PARTITION BY d.domain ORDER BY m.minute)) AS run
    FROM domains d CROSS JOIN minutes m
    WHERE NOT EXISTS (SELECT 1 FROM heard h WHERE h.domain = d.domain AND h.minute = m.minute)
)
-- Longest runs of minutes in which a registered domain has no valid row.
SELECT domain, strftime(min(minute), '%Y-%m-%d %H:%M') AS silent_from,
       strftime(max(minute), '%Y-%m-%d %H:%M') AS silent_to, count(*) AS minutes
FROM silent GROUP BY domain, run
