-- Each counter value plus one.
SELECT lane, n, n + 1 AS value FROM counter_ticks
