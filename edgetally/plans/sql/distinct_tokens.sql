WITH toks AS (
    SELECT line_id,
           CASE WHEN line = '' THEN ['']
                WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS t
    FROM text_lines
), flat AS (
    SELECT line_id, unnest(generate_series(0, len(t) - 1)) AS position, unnest(t) AS token
    FROM toks WHERE len(t) > 0
)
-- Distinct exact tokens.
SELECT DISTINCT token FROM flat
