-- Every version of every cell, numbered oldest first, with the value it replaced.
SELECT decode(row_key) AS id, family, qualifier,
       row_number() OVER w AS version, cell_ts, decode(value) AS value,
       decode(lag(value) OVER w) AS replaced_value,
       row_number() OVER w = count(*) OVER (PARTITION BY row_key, family, qualifier) AS is_current
FROM student_cells
WINDOW w AS (PARTITION BY row_key, family, qualifier ORDER BY cell_ts ASC NULLS FIRST, value ASC NULLS FIRST)
