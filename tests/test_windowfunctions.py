"""User functions over whole windows, on rows made up for the tests."""

import pytest
from pyspark.sql import functions as F

from edgetally.operators import windowfunctions as wf

ROWS = "domain string, event_ts timestamp, value long"


def widest(frame, group):
    """A made-up function that no built-in sum can state: the spread of a window's values."""
    return frame.groupby(group, dropna=False).agg(low=("value", "min"), high=("value", "max"), n=("value", "size")).reset_index()


def merged(frame, group):
    return frame.groupby(group, dropna=False).agg(low=("low", "min"), high=("high", "max"), n=("n", "sum")).reset_index()


SPREAD = wf.WindowFunction(widest, merged, lambda f, group: f.assign(spread=f.high - f.low),
                           "low long, high long, n long", "spread long, n long")


def rows(spark, values, partitions=5):
    df = spark.createDataFrame(values, "domain string, s double, value long")
    return df.select("domain", F.timestamp_micros((F.col("s") * 1_000_000).cast("long")).alias("event_ts"), "value").repartition(partitions)


def result(df):
    return sorted(((r.domain or "", r.w, r.spread, r.n) for r in df.select(
        "domain", F.unix_seconds("window_start").alias("w"), "spread", "n").collect()))


VALUES = [("a", t / 7, t) for t in range(3000)] + [("b", 59.999999, 5), ("b", 60.0, 7), (None, 1.0, 3)]


def expected(values, upto=10 ** 9):
    groups = {}
    for domain, s, value in values:
        groups.setdefault((domain or "", int(s // 60) * 60), []).append(value)
    return sorted((d, w, max(v) - min(v), len(v)) for (d, w), v in groups.items() if w + 60 <= upto)


def test_every_row_reaches_the_function(spark, monkeypatch):
    assert result(wf.apply_to_windows(rows(spark, VALUES), "domain", "event_ts", 60, SPREAD)) == expected(VALUES)
    assert result(wf.apply_to_windows(rows(spark, []), "domain", "event_ts", 60, SPREAD)) == []


def test_busy_window_sends_one_state_per_task(spark):
    busy = rows(spark, [("a", 1.0, i) for i in range(5000)], partitions=4)
    assert wf.window_states(busy, "domain", "event_ts", 60, SPREAD).count() == 4


def test_stream_gives_closed_windows_once_after_a_restart(spark, tmp_folder):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    parts = [[v for v in VALUES if v[1] < 130], [v for v in VALUES if v[1] >= 130]]
    for part in parts:
        rows(spark, part).write.mode("append").parquet(f"{tmp_folder}/in")
        stream = spark.readStream.schema(ROWS).parquet(f"{tmp_folder}/in")
        query = (wf.apply_to_stream(stream, "domain", "event_ts", 60, SPREAD).writeStream.format("parquet")
                 .option("path", f"{tmp_folder}/out").option("checkpointLocation", f"{tmp_folder}/checkpoint")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    last = max(v[1] for v in VALUES)
    assert result(spark.read.parquet(f"{tmp_folder}/out")) == expected(VALUES, upto=last - 10)


def test_stream_passes_many_closed_windows_at_once(spark, tmp_folder):
    rows(spark, [(f"d{i}", t, i) for i in range(500) for t in (1.0, 100.0)]).write.parquet(f"{tmp_folder}/in")
    at_once = SPREAD._replace(finish=lambda f, group: f.assign(spread=len(f)))
    stream = spark.readStream.schema(ROWS).parquet(f"{tmp_folder}/in")
    (wf.apply_to_stream(stream, "domain", "event_ts", 60, at_once).writeStream.format("parquet")
     .option("path", f"{tmp_folder}/out").option("checkpointLocation", f"{tmp_folder}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    closed = spark.read.parquet(f"{tmp_folder}/out")
    assert closed.count() == 500 and closed.where("spread > 10").count() > 400
