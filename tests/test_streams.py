"""Streaming jobs run as real streams over small made-up files, one file per
micro-batch, with a stop and restart from the checkpoint."""

import datetime as dt
import json
import time

from edgetally.sources.documents import DocumentIndex
from edgetally.streaming import jobs
from edgetally.streaming.sources import table_stream, topic_records, topic_stream

ONCE = {"availableNow": True}


def log_line(ts: str, traffic: int, domain: str = "a.test", level: str = "M") -> str:
    return "\t".join(["app", "CN", level, ts, "192.0.2.1", domain, str(traffic)]) + "\t"


def put_topic_file(spark, folder, i, lines):
    rows = [(None, line.encode() if line is not None else None, "log", 0, i * 100 + j,
             dt.datetime(2024, 1, 1) + dt.timedelta(seconds=i), 0) for j, line in enumerate(lines)]
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/f{i:03d}")
    time.sleep(0.05)


def test_flagship_stream_drops_late_rows_and_restarts(spark, tmp_folder):
    # Made-up arrivals, one per micro-batch: (event time, traffic).
    arrivals = [("10:00:05", 1), ("10:00:50", 2), ("10:01:09", 4), ("10:00:10", 8),
                ("10:01:10", 16), ("10:00:20", 32), ("10:00:30", 64), ("10:03:00", 128)]
    src, index = f"{tmp_folder}/topic", f"{tmp_folder}/index"

    def start():
        records = topic_records(topic_stream(spark, "log", "g", folder=src, max_records_per_batch=1))
        return jobs.start_domain_traffic_stream(records, index, f"{tmp_folder}/rejects",
                                                f"{tmp_folder}/ck", ONCE)

    for first, last in ((0, 4), (4, 8)):
        for i in range(first, last):
            t, v = arrivals[i]
            put_topic_file(spark, src, i, [log_line(f"2024-01-01 {t}", v)])
        for q in start():
            q.awaitTermination()
    docs = {r["doc_id"]: json.loads(r["doc"]) for r in DocumentIndex(spark, index).read().collect()}
    assert set(docs) == {"2024-01-01 10:00-a.test", "2024-01-01 10:01-a.test"}
    assert docs["2024-01-01 10:01-a.test"]["traffic"] == 20
    first = docs["2024-01-01 10:00-a.test"]["traffic"]
    assert 11 <= first <= 11 + 32 + 64  # late rows may survive a batch boundary
    assert first & 64 == 0               # the row two batches behind the watermark is dropped


def test_incremental_merge_replay_is_noop(spark, tmp_folder):
    src = f"{tmp_folder}/topic"
    put_topic_file(spark, src, 0, [log_line("2024-01-01 10:00:05", 1), "broken line"])
    put_topic_file(spark, src, 1, [log_line("2024-01-01 10:00:06", 2), log_line("2024-01-01 10:05:00", 5)])
    records = topic_records(topic_stream(spark, "log", "g", folder=src, max_records_per_batch=1))
    query = jobs.start_incremental_merge(records, f"{tmp_folder}/t", f"{tmp_folder}/ck", ONCE)
    query.awaitTermination()
    table = jobs.traffic_table(spark, f"{tmp_folder}/t")
    got = {r["time"]: r["traffic"] for r in table.read_sum().collect()}
    assert got == {"2024-01-01 10:00": 3, "2024-01-01 10:05": 5}
    assert table.is_committed(0, query.id) and table.is_committed(1, query.id)
    replay = spark.createDataFrame([("2024-01-01 10:00", "a.test", 100)], table.schema)
    assert not table.commit(replay, 1, query.id)
    assert {r["time"]: r["traffic"] for r in table.read_sum().collect()} == got
    table.compact(resolve="sum")
    assert {r["time"]: r["traffic"] for r in table.read_sum().collect()} == got


def test_student_upsert_latest_line_wins(spark, tmp_folder):
    # Made-up student lines, including a short line and an unparseable age.
    batches = [[(1, "1,Ann,20"), (2, "2,Bo,30"), (3, "3,Cy")],
               [(4, "1,Ann B,21,extra"), (5, "2,Bo,x"), (6, " 2 ,Bo C, 31 ")]]
    src = f"{tmp_folder}/in"
    for i, batch in enumerate(batches):
        rows = [(lid, dt.datetime(2024, 1, 1, 0, 0, lid), v) for lid, v in batch]
        spark.createDataFrame(rows, "line_id bigint, arrival_ts timestamp, value string") \
            .coalesce(1).write.parquet(f"{src}/b{i}")
        q = jobs.start_student_upsert(table_stream(spark, src, "line_id bigint, arrival_ts timestamp, value string", 1),
                                      f"{tmp_folder}/t", f"{tmp_folder}/ck", ONCE)
        q.awaitTermination()
    table = jobs.student_table(spark, f"{tmp_folder}/t")
    got = {r["id"]: (r["name"], r["age"], r["line_id"]) for r in table.read("line_id").collect()}
    assert got == {1: ("Ann B", 21, 4), 2: ("Bo C", 31, 6)}


def test_window_upserts_keep_open_windows(spark, tmp_folder):
    rows = [(1, dt.datetime(2024, 1, 1, 0, 0, 1), "A,b"), (2, dt.datetime(2024, 1, 1, 0, 0, 7), "a")]
    src = f"{tmp_folder}/in"
    spark.createDataFrame(rows, "line_id bigint, arrival_ts timestamp, line string").write.parquet(f"{src}/b0")
    from edgetally.operators.tokens import normalized_tokens
    from edgetally.operators.windows import token_counts_per_window
    stream = table_stream(spark, src, "line_id bigint, arrival_ts timestamp, line string")
    counts = token_counts_per_window(normalized_tokens(stream.withWatermark("arrival_ts", "10 seconds"),
                                                       keep=["arrival_ts"]), "arrival_ts", "5 seconds")
    jobs.start_window_upserts(counts, ["window_start", "token"], f"{tmp_folder}/t", f"{tmp_folder}/ck",
                              ONCE).awaitTermination()
    schema = "window_start timestamp, window_end timestamp, token string, count bigint"
    got = {(r["window_start"].second, r["token"]): r["count"]
           for r in jobs.read_window_table(spark, f"{tmp_folder}/t", ["window_start", "token"], schema).collect()}
    assert got == {(0, "a"): 1, (0, "b"): 1, (5, "a"): 1}


def test_merge_with_a_new_checkpoint_counts_each_record_once(spark, tmp_folder):
    line = "app\tNO\tM\t2026-03-02 10:00:0{}\t10.0.0.1\ta.test\t{}\t"  # made up for the test
    schema = "topic_partition int, log_offset bigint, broker_ts timestamp, value string"
    rows = lambda *offsets: spark.createDataFrame([(0, o, None, line.format(o, 10 ** o)) for o in offsets], schema)
    rows(0, 1).write.parquet(f"{tmp_folder}/in")
    for run in ("one", "two"):
        stream = spark.readStream.schema(schema).parquet(f"{tmp_folder}/in")
        query = jobs.start_incremental_merge(stream, f"{tmp_folder}/t", f"{tmp_folder}/{run}", {"availableNow": True})
        query.awaitTermination()
        rows(2).write.mode("append").parquet(f"{tmp_folder}/in") if run == "one" else None
    assert [r.traffic for r in jobs.traffic_table(spark, f"{tmp_folder}/t").read_sum().collect()] == [111]
