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
), once AS (
    SELECT DISTINCT topic_partition, log_offset, event_ts, domain, traffic FROM valid
), totals AS (
    SELECT lower(domain) AS domain, sum(traffic)::BIGINT AS traffic FROM once GROUP BY 1
), claims AS (
    SELECT lower(trim(domain, ' ')) AS domain, user_id, updated_at, config_id
    FROM domain_owners WHERE domain IS NOT NULL AND user_id <> ''
), billed AS (
    SELECT * FROM claims
    QUALIFY row_number() OVER (PARTITION BY domain ORDER BY updated_at DESC NULLS LAST, config_id DESC) = 1
)
-- Domains that several users claim, the user billed now and the traffic at stake.
SELECT b.domain, b.user_id, count(DISTINCT c.user_id) AS claimants,
       bool_or(c.user_id <> b.user_id AND c.updated_at IS NOT DISTINCT FROM b.updated_at) AS tied,
       coalesce(any_value(t.traffic), 0)::BIGINT AS traffic
FROM billed b JOIN claims c ON c.domain = b.domain LEFT JOIN totals t ON t.domain = b.domain
GROUP BY b.domain, b.user_id
HAVING count(DISTINCT c.user_id) > 1
