"""Sessions, surges, sums and the archive, on rows made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from edgetally.operators.accesslog import ARCHIVE_SCHEMA, archive_log
from edgetally.operators.sessions import viewer_sessions
from edgetally.operators.traffic import traffic_per_minute, traffic_surges

ROWS = "ip string, domain string, s long, traffic long"


def sessions(spark, rows):
    df = spark.createDataFrame(rows, ROWS).withColumn("event_ts", F.timestamp_seconds("s"))
    return sorted(tuple(r) for r in viewer_sessions(df).select(
        "ip", "domain", F.unix_seconds("started"), F.unix_seconds("ended"), "requests", "traffic").collect())


def test_a_gap_of_exactly_thirty_minutes_continues(spark):
    assert sessions(spark, [("", "d", 100, 1), ("", "d", 1900, 2), ("", "d", 3701, 4), ("x", "d", 1900, 8)]) == [
        ("", "d", 100, 1900, 2, 3), ("", "d", 3701, 3701, 1, 4), ("x", "d", 1900, 1900, 1, 8)]


def test_sessions_match_a_plain_walk(spark):
    rng = random.Random(4)
    # One address has most of the records.
    rows = [(rng.choice("aaaaab"), rng.choice("de"), rng.randrange(-90000, 900000), 1) for _ in range(900)]
    want = []
    for key in sorted({r[:2] for r in rows}):
        times = sorted(r[2] for r in rows if r[:2] == key)
        for t in times:
            if want and want[-1][:2] == key and t - want[-1][3] <= 1800:
                want[-1] = (*want[-1][:3], t, want[-1][4] + 1, want[-1][5] + 1)
            else:
                want.append((*key, t, t, 1, 1))
    assert sessions(spark, rows) == sorted(want)


def surges(spark, minutes):
    rows = [(m, "d", traffic) for m, traffic in minutes.items()]
    df = spark.createDataFrame(rows, "m long, domain string, traffic long").withColumn(
        "time", F.date_format(F.timestamp_seconds(F.col("m") * 60), "yyyy-MM-dd HH:mm"))
    return [(r.time[-5:], r.traffic, r.baseline, r.earlier_minutes) for r in traffic_surges(df).collect()]


def test_surges_look_back_an_hour_across_midnight(spark):
    calm = {1440 * 9 - 60 + i: 2 for i in range(0, 60, 6)}
    assert surges(spark, calm | {1440 * 9: 6}) == []
    assert surges(spark, calm | {1440 * 9: 7}) == [("00:00", 7, 2.0, 10)]
    assert surges(spark, calm | {1440 * 9 + 1: 7}) == []  # only nine rows are left
    assert surges(spark, {m: 0 for m in calm} | {1440 * 9: 7}) == []
    big = 2 ** 62
    assert surges(spark, {m: big // 4 for m in calm} | {1440 * 9: big}) == [("00:00", big, big / 4, 10)]


def test_a_sum_beyond_64_bits_costs_only_its_own_minute(spark):
    rows = spark.createDataFrame([("a", 2 ** 63 - 1), ("a", 2 ** 63 - 1), ("b", 1)], "domain string, traffic long")
    got = traffic_per_minute(rows.withColumn("event_ts", F.timestamp_seconds(F.lit(0))))
    assert {(r.domain, r.traffic) for r in got.collect()} == {("a", None), ("b", 1)}


def line(offset, time="2026-03-02 00:00:01", level="M", traffic="5", copies=1):
    return [(0, offset, f"app\tCN\t{level}\t{time}\t1.1.1.1\td\t{traffic}\t")] * copies


@pytest.fixture()
def archive(spark, tmp_folder):
    def run(batches, name):
        for rows in batches:
            lines = spark.createDataFrame(rows, "topic_partition int, log_offset long, value string").withColumn(
                "broker_ts", F.timestamp_seconds(F.col("log_offset") * 40000))
            archive_log(lines, f"{tmp_folder}/{name}", f"{tmp_folder}/{name}-bad")
        read = lambda schema, path: sorted(map(str, spark.read.schema(schema).parquet(path).collect()))
        return (read(ARCHIVE_SCHEMA, f"{tmp_folder}/{name}"),
                read("topic_partition int, log_offset long, value string, reason string", f"{tmp_folder}/{name}-bad"))
    return run


def test_archive_is_the_same_however_records_arrive(archive):
    rows = [*line(1, copies=2), *line(2, "1970-01-01 00:00:00", "E", "x"), *line(3, "2026-03-03 00:00:00"), *line(4, "bad"),
            *line(5, traffic="x"), *line(6, level=" W", traffic=" 7 "), (0, 7, None), (0, 8, "")]
    good, bad = archive([rows], "once")
    assert len(good) == 4 and len(bad) == 4
    assert archive([rows[:3], rows[1:6], rows[5:], rows], "parts") == (good, bad)
    assert archive([rows[6:], rows[:6], rows[:1]], "late") == (good, bad)
