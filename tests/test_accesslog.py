from pyspark.sql import functions as F

from edgetally.operators.accesslog import dedup_records, log_rejects, valid_log_rows
from edgetally.operators.traffic import error_rate_per_minute, traffic_per_minute

T = "\t"


def line(level="M", time="2026-03-02 10:15:30", domain="a.test", traffic="100", app="app"):
    return T.join([app, "CN", level, time, "192.0.2.1", domain, traffic]) + T


# Made-up log lines covering the accepted, filtered and rejected shapes.
LINES = [
    (0, 1, line()),                                   # valid
    (0, 2, line(level="m", traffic=" 7 ")),           # valid: lower-case level, padded traffic
    (0, 3, line(level="E", traffic="abc")),           # filtered: E line, traffic not examined
    (0, 4, line(time="1970-01-01 00:00:00")),         # filtered: the zero time
    (0, 5, line(time="2026-02-30 10:00:00")),         # rejected: time
    (0, 6, line(traffic="12.5")),                     # rejected: traffic
    (0, 7, "app\tCN\tM\t2026-03-02 10:15:30\tip\td"),  # rejected: six fields
    (0, 8, None),                                     # rejected: no fields at all
    (0, 9, line(level=" M")),                         # filtered: level is not trimmed
    (0, 10, line(domain="A.test", traffic="-3")),     # valid, domain case kept
    (0, 11, line() + "extra"),                        # valid: fields past 6 ignored
    (1, 1, line(time="2026-3-2 10:15:30", level="E")),  # rejected: time, whatever the level
    (1, 2, line(traffic="99999999999999999999")),     # rejected: traffic beyond 64 bits
]


def lines_df(spark):
    return spark.createDataFrame(LINES, "topic_partition int, log_offset bigint, value string")


def test_valid_rows(spark):
    rows = valid_log_rows(lines_df(spark)).collect()
    assert sorted((r["topic_partition"], r["log_offset"]) for r in rows) == [(0, 1), (0, 2), (0, 10), (0, 11)]
    by_offset = {r["log_offset"]: r for r in rows}
    assert by_offset[2]["traffic"] == 7 and by_offset[10]["domain"] == "A.test"


def test_rejects_and_reasons(spark):
    got = {(r["topic_partition"], r["log_offset"]): r["reason"] for r in log_rejects(lines_df(spark)).collect()}
    assert got == {(0, 5): "time", (0, 6): "traffic", (0, 7): "fields", (0, 8): "fields",
                   (1, 1): "time", (1, 2): "traffic"}


def test_traffic_per_minute_sums_and_case(spark):
    out = {(r["time"], r["domain"]): r["traffic"] for r in traffic_per_minute(valid_log_rows(lines_df(spark))).collect()}
    assert out == {("2026-03-02 10:15", "a.test"): 207, ("2026-03-02 10:15", "A.test"): -3}


def test_dedup_keeps_one_copy(spark):
    df = lines_df(spark)
    doubled = df.unionByName(df.where("log_offset <= 2"))
    assert dedup_records(doubled).count() == df.count()


def test_error_rate(spark):
    rows = error_rate_per_minute(lines_df(spark)).where(F.col("domain") == "a.test").collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["m_lines"], r["e_lines"]) == (5, 1)
    assert abs(r["error_share"] - 1 / 6) < 1e-12


def test_staged_log_splits_outcomes(spark, tmp_folder):
    from edgetally.operators.accesslog import stage_log, staged_rejects, staged_valid_rows
    df = lines_df(spark)
    stage_log(df, f"{tmp_folder}/staged")
    assert sorted(staged_valid_rows(spark, f"{tmp_folder}/staged").collect()) == sorted(valid_log_rows(df).collect())
    assert sorted(staged_rejects(spark, f"{tmp_folder}/staged").collect()) == sorted(log_rejects(df).collect())
