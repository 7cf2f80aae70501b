import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from edgetally.operators.lateness import mark_late

BASE = dt.datetime(2024, 1, 1, 10, 0, 0)


def brute_force(rows, disorder=10, window=60):
    """Sequential model: rows are (arrival, partition, offset, event)."""
    out, best = {}, None
    for arrival, part, off, event in sorted(rows):
        mark = None if best is None else best - dt.timedelta(seconds=disorder)
        start = event.replace(second=0, microsecond=0)
        end = start + dt.timedelta(seconds=window)
        out[(part, off)] = (mark, mark is not None and end <= mark)
        best = event if best is None else max(best, event)
    return out


def run(spark, rows, partitions):
    df = spark.createDataFrame(rows, "broker_ts timestamp, topic_partition int, log_offset bigint, event_ts timestamp")
    got = mark_late(df, num_partitions=partitions).collect()
    return {(r["topic_partition"], r["log_offset"]): (r["watermark"], r["late"]) for r in got}


def test_late_rows_in_arrival_order(spark):
    # One row per arrival second: (seconds after BASE of the event).
    events = [5, 50, 69, 10, 70, 20, 30, 180]
    rows = [(BASE + dt.timedelta(minutes=i), 0, i, BASE + dt.timedelta(seconds=e)) for i, e in enumerate(events)]
    got = run(spark, rows, 3)
    assert got == brute_force(rows)
    assert [got[(0, i)][1] for i in range(8)] == [False, False, False, False, False, True, True, False]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 400), st.integers(0, 2), st.integers(-200, 400)), min_size=1, max_size=60),
       st.integers(1, 5))
def test_matches_sequential_model(spark, spec, partitions):
    rows = [(BASE + dt.timedelta(seconds=a), p, i, BASE + dt.timedelta(seconds=e))
            for i, (a, p, e) in enumerate(spec)]
    assert run(spark, rows, partitions) == brute_force(rows)


def test_result_may_be_coalesced_and_united(spark):
    import datetime as dt
    base = dt.datetime(2026, 3, 2)
    rows = [(base + dt.timedelta(seconds=i), 0, i, base + dt.timedelta(seconds=i - (400 if i % 7 == 0 else 0)))
            for i in range(600)]
    df = spark.createDataFrame(rows, "broker_ts timestamp, topic_partition int, log_offset bigint, event_ts timestamp")
    marked = mark_late(df, num_partitions=4)
    late = {r.log_offset for r in marked.collect() if r.late}
    assert late and {r.log_offset for r in marked.coalesce(1).collect() if r.late} == late
    assert [r.log_offset in late for r in marked.union(marked).collect() if r.late] == [True] * 2 * len(late)


def test_any_year(spark):
    df = spark.sql("""select timestamp'2026-03-02' + make_dt_interval(0, 0, 0, id) broker_ts, 0 topic_partition, id log_offset,
                   if(id = 1, timestamp'9999-12-31 23:59:00', timestamp'0001-01-02') event_ts from range(3)""")
    got = mark_late(df, num_partitions=2).selectExpr("log_offset", "late", "year(event_ts) y", "year(watermark) w")
    assert sorted(tuple(r) for r in got.collect()) == [(0, False, 1, None), (1, False, 9999, 1), (2, True, 1, 9999)]
