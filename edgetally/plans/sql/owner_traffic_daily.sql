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
), owners AS (
    SELECT domain_key, user_id FROM (
        SELECT lower(trim(domain, ' ')) AS domain_key, user_id,
               row_number() OVER (PARTITION BY lower(trim(domain, ' '))
                                  ORDER BY updated_at DESC NULLS LAST, config_id DESC) AS rn
        FROM domain_owners
        WHERE domain IS NOT NULL AND user_id IS NOT NULL AND user_id <> ''
    ) WHERE rn = 1
)
-- Traffic and record count per owner per UTC day, each record once.
, once AS (SELECT DISTINCT topic_partition, log_offset, event_ts, domain, traffic FROM valid)
SELECT strftime(date_trunc('day', event_ts), '%Y-%m-%d') AS day, coalesce(o.user_id, '-') AS user_id,
       sum(traffic)::BIGINT AS traffic, count(*) AS lines
FROM once v LEFT JOIN owners o ON lower(v.domain) = o.domain_key
GROUP BY 1, 2
