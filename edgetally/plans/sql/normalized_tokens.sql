-- Non-empty tokens of the lower-cased line.
WITH toks AS (
    SELECT line_id, list_filter(string_split(lower(line), ','), lambda x: x <> '') AS t FROM text_lines
)
SELECT line_id, unnest(generate_series(0, len(t) - 1))::INTEGER AS position, unnest(t) AS token
FROM toks WHERE len(t) > 0
