-- Every number line, once.
SELECT line FROM number_lines
