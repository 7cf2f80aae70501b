-- Rows passed to the text sink.
SELECT 'lines_to_sink' AS metric, count(*) AS rows FROM text_lines
