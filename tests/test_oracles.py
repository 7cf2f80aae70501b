"""Each batch job against the DuckDB statement of what it returns."""

import pytest
from pyspark import SparkContext

from edgetally.plans import counters, logs, owners, students, text
from tests.compare import diff, oracle_sql

JOBS = {
    "access_log_parse": logs.access_log_parse,
    "malformed_log_lines": logs.malformed_log_lines,
    "domain_traffic_per_minute": logs.domain_traffic_per_minute,
    "domain_traffic_per_minute_on_time": logs.domain_traffic_per_minute_on_time,
    "late_log_rows": logs.late_log_rows,
    "domain_traffic_documents": logs.domain_traffic_documents,
    "access_lines_dedup": logs.access_lines_dedup,
    "domain_error_rate_per_minute": logs.domain_error_rate_per_minute,
    "domain_traffic_per_minute_dedup": logs.domain_traffic_per_minute_dedup,
    "domain_traffic_hourly_rollup": logs.domain_traffic_hourly_rollup,
    "first_n": logs.first_records,
    "group_first_n": logs.first_records_per_domain,
    "group_top_n": logs.busiest_minutes_per_domain,
    "top_domains_per_minute": logs.top_domains_per_minute,
    "event_time_window_apply": logs.event_time_window_apply,
    "viewer_sessions": logs.viewer_sessions,
    "domain_traffic_surges": logs.domain_traffic_surges,
    "access_log_archive": logs.access_log_archive,
    "country_traffic_per_hour": logs.country_traffic_per_hour,
    "late_share_per_domain": logs.late_share_per_domain,
    "domain_owner_map": owners.domain_owner_map,
    "owner_traffic_per_minute": owners.owner_traffic_per_minute,
    "owner_traffic_daily": owners.owner_traffic_daily,
    "owner_traffic_monthly_invoice": owners.owner_traffic_monthly_invoice,
    "contested_domain_traffic": owners.contested_domain_traffic,
    "domain_silent_spans": owners.domain_silent_spans,
    "join_inner": owners.join_inner,
    "join_left_outer": owners.join_left_outer,
    "join_right_outer": owners.join_right_outer,
    "join_full_outer": owners.join_full_outer,
    "dense_domain_minute_grid": owners.dense_domain_minute_grid,
    "broadcast_owner_lookup": owners.broadcast_owner_lookup,
    "per_partition_owner_lookup": owners.per_partition_owner_lookup,
    "unregistered_domain_lines": owners.unregistered_domain_lines,
    "map_project": counters.map_project,
    "filter_rows": counters.filter_rows,
    "rows_to_cells": students.rows_to_cells,
    "student_cells_scan": students.student_cells_scan,
    "student_cells_history": students.student_cells_history,
    "word_count": text.word_count,
    "distinct_tokens": text.distinct_tokens,
    "flat_map_tokens": text.flat_map_tokens,
    "normalized_tokens": text.normalized_tokens,
    "integer_tokens": text.integer_tokens,
    "text_sink": text.text_sink,
    "observed_row_count": text.observed_row_count,
}


@pytest.mark.parametrize("job", [owners.per_partition_owner_lookup, owners.unregistered_domain_lines])
def test_table_too_large_to_ship_is_an_error(spark, tables, job):
    with pytest.raises(ValueError, match="too large to ship"):
        job(spark, tables, max_bytes=1000)


@pytest.mark.parametrize("name", ["per_partition_owner_lookup", "unregistered_domain_lines"])
def test_tables_are_shipped_as_files(spark, tables, monkeypatch, name):
    """Spark sends local folders to tasks only when it runs on one machine."""
    add = SparkContext.addFile

    def add_file(context, path, recursive=False):
        assert not recursive
        add(context, path)

    monkeypatch.setattr(SparkContext, "addFile", add_file)
    assert JOBS[name](spark, tables).count() > 0
