-- Counter values plus one, above five.
SELECT lane, n, n + 1 AS value FROM counter_ticks WHERE n + 1 > 5
