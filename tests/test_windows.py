import datetime as dt

from edgetally.operators.tokens import integer_tokens
from edgetally.operators.windows import counts_per_window_text, sums_per_window

BASE = dt.datetime(2024, 1, 1)


def values(spark):
    # (seconds after midnight, line): made-up number lines.
    rows = [(1, 0, "1,2"), (2, 4, "3"), (3, 5, "4"), (4, 11, "5")]
    df = spark.createDataFrame([(i, BASE + dt.timedelta(seconds=s), line) for i, s, line in rows],
                               "line_id bigint, arrival_ts timestamp, line string")
    return integer_tokens(df, keep=["arrival_ts"])


def by_start(rows, col):
    return {int((r["window_start"] - BASE).total_seconds()): r[col] for r in rows}


def test_tumbling_sum(spark):
    got = by_start(sums_per_window(values(spark), "arrival_ts", "5 seconds").collect(), "total")
    assert got == {0: 6, 5: 4, 10: 5}


def test_sliding_sum(spark):
    got = by_start(sums_per_window(values(spark), "arrival_ts", "10 seconds", "5 seconds").collect(), "total")
    assert got == {-5: 6, 0: 10, 5: 9, 10: 5}


def test_window_counts_text(spark):
    rows = counts_per_window_text(values(spark), "arrival_ts", "5 seconds").collect()
    assert by_start(rows, "row_count") == {0: 3, 5: 1, 10: 1}
    assert all(str(r["row_count"]) in r["description"] for r in rows)
