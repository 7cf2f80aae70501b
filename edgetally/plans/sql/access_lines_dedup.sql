-- One row per (topic_partition, log_offset); copies are identical rows.
SELECT DISTINCT topic_partition, log_offset, broker_ts, value FROM access_lines
