-- 32-bit integer tokens of number lines, positions over kept tokens.
WITH toks AS (
    SELECT line_id,
           list_filter(list_transform(list_filter(string_split(line, ','), lambda x: x <> ''),
                                      lambda x: CASE WHEN regexp_full_match(trim(x, ' '), '[+-]?[0-9]+')
                                                THEN try_cast(trim(x, ' ') AS INTEGER) END),
                       lambda x: x IS NOT NULL) AS t
    FROM number_lines
)
SELECT line_id, unnest(generate_series(0, len(t) - 1))::INTEGER AS position, unnest(t) AS value
FROM toks WHERE len(t) > 0
