import os

import pytest

from edgetally.operators.extensions import map_partitions_with, per_window, window_apply
from edgetally.plans import logs


def test_window_apply_equals_builtin(spark, tables):
    split = logs.event_time_window_apply(spark, tables)
    builtin = logs.domain_traffic_per_minute(spark, tables)
    assert sorted(split.collect()) == sorted(builtin.collect())


def test_window_apply_sees_whole_windows(spark):
    import datetime as dt
    base = dt.datetime(2024, 1, 1, 10, 0)
    rows = [("a", base + dt.timedelta(seconds=s), 1) for s in (1, 2, 61, 62, 63)] + [("b", base, 5)]
    df = spark.createDataFrame(rows, "domain string, event_ts timestamp, traffic bigint").repartition(3)

    def size(key, window_start, frame):
        return [(key, window_start, len(frame))]

    fn = per_window(size, "domain", ["domain", "w", "n"])
    got = window_apply(df, "domain", "event_ts", 60, fn, "domain string, w timestamp, n long").collect()
    assert sorted((r["domain"], r["n"]) for r in got) == [("a", 2), ("a", 3), ("b", 1)]


class Marker:
    """A resource that records its opening and closing in a folder."""

    def __init__(self, folder):
        import uuid
        self.path = os.path.join(folder, uuid.uuid4().hex)
        open(self.path + ".open", "w").close()

    def close(self):
        open(self.path + ".closed", "w").close()


def test_resource_per_partition_closed_on_failure(spark, tmp_folder):
    df = spark.range(100).repartition(4)

    def ok(resource, pdf):
        return pdf

    assert map_partitions_with(df, lambda: Marker(tmp_folder), ok, "id long").count() == 100
    names = os.listdir(tmp_folder)
    assert sum(n.endswith(".open") for n in names) == 4 and sum(n.endswith(".closed") for n in names) == 4

    failing = tmp_folder + "/failing"
    os.makedirs(failing)

    def boom(resource, pdf):
        raise ValueError("made-up failure")

    with pytest.raises(Exception):
        map_partitions_with(spark.range(10).repartition(1), lambda: Marker(failing), boom, "id long").collect()
    names = os.listdir(failing)
    assert names and sum(n.endswith(".open") for n in names) == sum(n.endswith(".closed") for n in names)
