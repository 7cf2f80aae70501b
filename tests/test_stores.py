"""Jobs that write to a store through the caller's writer. All rows are made up for the tests."""

import glob
import json
import uuid
from functools import partial

import pytest
from pyspark.sql import functions as F

from edgetally.functions import int32_big_endian, int32_to_bytes
from edgetally.operators.repair import repair_traffic_index, sync_students
from edgetally.plans.students import convert_ages
from edgetally.sources.cellstore import CellStore
from edgetally.sources.writers import send_rows


class Log:
    """Notes what a store's client is asked to do, one file for each writer."""

    def __init__(self, folder, fail_on=None):
        self.file, self.fail_on = open(f"{folder}/{uuid.uuid4().hex}.json", "w"), fail_on

    def write(self, rows):
        self.file.write(json.dumps([{k: str(v) for k, v in r.items()} for r in rows]) + "\n")
        if self.fail_on and any(self.fail_on in str(r) for r in rows):
            raise RuntimeError("the store is gone")

    def close(self):
        self.file.write('"closed"\n')
        self.file.close()


def calls(folder):
    """Per writer, the batches it got; each writer must have been closed."""
    out = []
    for path in glob.glob(f"{folder}/*.json"):
        *batches, last = [json.loads(line) for line in open(path)]
        assert last == "closed"
        out.append(batches)
    return out


def test_one_writer_per_partition_gets_batches(spark, tmp_folder):
    df = spark.range(0, 95, numPartitions=3).union(spark.range(0))
    assert send_rows(df, partial(Log, tmp_folder), batch_rows=10) == 95
    got = calls(tmp_folder)
    assert len(got) == 3 and max(len(b) for batches in got for b in batches) == 10
    assert sorted(int(r["id"]) for batches in got for b in batches for r in b) == list(range(95))
    assert send_rows(df.where("id < 0"), partial(Log, tmp_folder)) == 0 and len(calls(tmp_folder)) == 3


def test_writer_is_closed_after_a_failure(spark, tmp_folder):
    with pytest.raises(Exception, match="the store is gone"):
        send_rows(spark.range(5), partial(Log, tmp_folder, fail_on="3"))
    assert calls(tmp_folder)


def test_only_wrong_documents_are_sent(spark, tmp_folder):
    minute = "2026-03-02 00:00"
    traffic = spark.createDataFrame([(minute, "a", 1), (minute, "b", 2), (minute, "é", 3), (minute, "", None)],
                                    "time string, domain string, traffic long")
    held = {"a": '{"traffic":1}', "b": '{"traffic":9}', "": '{"traffic":4}'}
    index = lambda: spark.createDataFrame([(f"{minute}-{k}", v) for k, v in held.items()], "doc_id string, doc string")
    wrong = repair_traffic_index(index(), traffic, partial(Log, tmp_folder))
    assert {(r.domain, r.indexed_traffic, r.traffic) for r in wrong.collect()} == {("b", 9, 2), ("é", None, 3), ("", 4, None)}
    for batches in calls(tmp_folder):
        held |= {r["doc_id"][17:]: r["doc"] for rows in batches for r in rows}
    assert json.loads(held["é"]) == {"time": minute, "domain": "é", "traffic": 3}
    before = len(calls(tmp_folder))
    assert repair_traffic_index(index(), traffic, partial(Log, tmp_folder)).count() == 0
    assert len(calls(tmp_folder)) == before


def cells(spark, rows):
    """Cells of family o from texts: row key, qualifier, value and time."""
    return spark.createDataFrame(rows, "k string, qualifier string, v string, t string").select(
        F.encode("k", "UTF-8").alias("row_key"), F.lit("o").alias("family"), "qualifier",
        F.to_timestamp("t").alias("cell_ts"), F.encode("v", "UTF-8").alias("value"))


def test_sync_writes_what_differs(spark, tmp_folder):
    store = CellStore(spark, f"{tmp_folder}/store")
    cells(spark, [("1", "name", "Ann", "2026-01-01"), ("1", "age", "07", "2090-01-01"), ("1", "city", "X", "2026-01-01"),
                  ("2", "name", "old", "2026-01-01"), ("2", "name", "Bob", "2026-01-02"), ("9", "age", "1", "2026-01-01"),
                  ]).write.parquet(store.path)
    table = spark.createDataFrame([(1, "Ann", 7), (2, "Bob", -3), (3, "", 0)], "id int, name string, age int")
    changed = sync_students(table, store.cells(), partial(Log, tmp_folder)).collect()
    assert {(bytes(r.row_key), r.qualifier, r.old_value and bytes(r.old_value), bytes(r.new_value)) for r in changed} == {
        (b"1", "age", b"07", b"7"), (b"2", "age", None, b"-3"), (b"3", "age", None, b"0")}
    sent = [r for batches in calls(tmp_folder) for rows in batches for r in rows]
    assert len(sent) == 3 and any(r["cell_ts"].startswith("2090-01-01 00:00:00.000001") for r in sent)


def test_put_is_current_without_reading_the_store(spark, tmp_folder):
    store = CellStore(spark, f"{tmp_folder}/store")
    cells(spark, [("1", "age", "5", "2090-01-01")]).write.parquet(store.path)
    write = lambda value: store.put(cells(spark, [("1", "age", value, None)]).drop("cell_ts"))
    write("6")
    assert bytes(store.current_view().first().value) == b"6"
    store.cells = None  # later puts know the time without the cells
    write("7")
    assert bytes(CellStore(spark, store.path).current_view().first().value) == b"7"


def test_ages_become_integers(spark, tmp_folder):
    store = CellStore(spark, f"{tmp_folder}/store")
    ages = {"1": "-5", "2": " 2147483647 ", "3": "abcd", "4": "2147483648", "5": "", "6": "0", "7": "-2147483648"}
    rows = [(k, "age", v, "2090-01-01") for k, v in ages.items()] + [("5", "name", "É", "2026-01-01")]
    cells(spark, rows).write.parquet(store.path)
    got = {r.id: (r.age, r.age_bytes and bytes(r.age_bytes), r.name) for r in
           convert_ages(store, f"{tmp_folder}/quarantine").collect()}
    number = lambda n: (n, n.to_bytes(4, "big", signed=True), None)
    assert got == {"1": number(-5), "2": number(2147483647), "3": (None, None, None), "4": (None, None, None),
                   "5": (None, None, "É"), "6": number(0), "7": number(-2147483648)}
    assert {bytes(r.row_key) for r in spark.read.parquet(f"{tmp_folder}/quarantine").collect()} == {b"3", b"4"}


def test_int32_round_trip(spark):
    df = spark.createDataFrame([(n,) for n in (0, 1, -1, 2 ** 31 - 1, -2 ** 31, None)], "n int")
    assert df.where(~int32_big_endian(int32_to_bytes("n")).eqNullSafe(F.col("n"))).count() == 0
