from edgetally.operators.cells import (
    cell_history, current_cells, overlay, rows_to_cells, scan_family, winning_writes,
)
from edgetally.sources.cellstore import CellStore
from edgetally.sources.documents import DocumentIndex, to_documents
from edgetally.sources.upserts import BatchLogTable


def test_document_index_rerun_changes_nothing(spark, tmp_folder):
    index = DocumentIndex(spark, f"{tmp_folder}/index")
    rows = spark.createDataFrame([("2026-03-02 10:15", "a.test", 5), ("2026-03-02 10:16", "a.test", 7)],
                                 "time string, domain string, traffic bigint")
    docs = to_documents(rows, ["time", "domain"], ["time", "domain", "traffic"])
    index.upsert(docs, 0)
    first = sorted(index.read().collect())
    index.upsert(docs, 0)
    index.upsert(docs.limit(1), 1)
    assert sorted(index.read().collect()) == first
    assert first[0]["doc_id"] == "2026-03-02 10:15-a.test"


def test_sum_table_adds_contributions_and_skips_committed(spark, tmp_folder):
    table = BatchLogTable(spark, f"{tmp_folder}/t", ["time", "domain"], "time string, domain string, traffic bigint")
    b0 = spark.createDataFrame([("m1", "a", 1), ("m1", "b", 2)], "time string, domain string, traffic bigint")
    b1 = spark.createDataFrame([("m1", "a", 10), ("m2", "a", 3)], "time string, domain string, traffic bigint")
    assert table.commit(b0, 0)
    assert table.commit(b1, 1)
    assert not table.commit(b1, 1)
    want = {("m1", "a"): 11, ("m1", "b"): 2, ("m2", "a"): 3}
    assert {(r["time"], r["domain"]): r["traffic"] for r in table.read_sum().collect()} == want
    table.compact(resolve="sum")
    table.commit(spark.createDataFrame([("m2", "a", 4)], "time string, domain string, traffic bigint"), 2)
    want[("m2", "a")] = 7
    assert {(r["time"], r["domain"]): r["traffic"] for r in table.read_sum().collect()} == want


def profiles(spark):
    # Made-up student rows: empty and null fields, a space-only city, a repeated id.
    rows = [(1, "1", "Ann", "20", "Oslo"), (2, "2", "", None, " "), (3, "1", "Ann B", "21", None)]
    return spark.createDataFrame(rows, "profile_seq bigint, id string, name string, age string, city string")


def test_rows_to_cells_round_trip(spark):
    cells = rows_to_cells(profiles(spark)).collect()
    got = {(r["profile_seq"], r["qualifier"]): (r["row_key"].decode(), r["value"].decode()) for r in cells}
    assert got == {(1, "name"): ("1", "Ann"), (1, "age"): ("1", "20"), (1, "city"): ("1", "Oslo"),
                   (2, "city"): ("2", " "), (3, "name"): ("1", "Ann B"), (3, "age"): ("1", "21")}


def test_cell_store_put_twice_and_scan(spark, tmp_folder):
    import datetime as dt
    stored = spark.createDataFrame([
        (b"1", "o", "city", dt.datetime(2025, 1, 1), b"Bergen"),
        (b"1", "o", "city", dt.datetime(2025, 2, 1), b"Oslo2"),
        (b"9", "o", "name", dt.datetime(2025, 1, 1), b""),
        (b"9", "h", "email", dt.datetime(2025, 1, 1), b"x@y"),
    ], "row_key binary, family string, qualifier string, cell_ts timestamp, value binary")
    store = CellStore(spark, f"{tmp_folder}/store")
    stored.write.parquet(store.path)
    written = winning_writes(rows_to_cells(profiles(spark)))
    store.put(written)
    once = sorted(store.current_view().collect())
    store.put(written)
    assert sorted(store.current_view().collect()) == once
    assert sorted(overlay(current_cells(stored), written).collect()) == once
    view = {(r["row_key"], r["qualifier"]): r["value"] for r in once}
    assert view[(b"1", "name")] == b"Ann B" and view[(b"1", "city")] == b"Oslo"
    assert view[(b"9", "email")] == b"x@y"
    scanned = {r["id"]: r for r in scan_family(store.cells()).collect()}
    assert set(scanned) == {"1", "2"}
    assert scanned["1"]["age"] == "21" and scanned["2"]["city"] == " " and scanned["2"]["name"] is None


def test_batch_log_compaction_keeps_content(spark, tmp_folder):
    from edgetally.sources.upserts import BatchLogTable
    table = BatchLogTable(spark, f"{tmp_folder}/log", ["k"], "k string, v bigint")
    table.write(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v bigint"), 0)
    table.write(spark.createDataFrame([("a", 3)], "k string, v bigint"), 1)
    upto = table.compact()
    assert upto is not None and table.compact() == upto
    table.write(spark.createDataFrame([("b", 5), ("c", 7)], "k string, v bigint"), 2)
    table.write(spark.createDataFrame([("a", 9)], "k string, v bigint"), 1)
    got = {r["k"]: r["v"] for r in table.read().collect()}
    assert got == {"a": 3, "b": 5, "c": 7}


def brute_force_history(cells):
    by_cell = {}
    for c in cells:
        by_cell.setdefault((c[0], c[1], c[2]), []).append(c)
    out = []
    for versions in by_cell.values():
        versions.sort(key=lambda c: (c[3] is not None, c[3] or 0, c[4]))
        for i, (key, fam, qual, ts, value) in enumerate(versions):
            replaced = versions[i - 1][4] if i else None
            out.append((key.decode(), fam, qual, i + 1, ts, value.decode(),
                        replaced.decode() if replaced is not None else None, i == len(versions) - 1))
    return sorted(out, key=repr)


def test_cell_history_splits_a_hot_cell(spark):
    from datetime import datetime, timedelta
    base = datetime(2026, 1, 1)
    cells = [(b"7", "o", "name", base + timedelta(seconds=i), f"n{i}".encode()) for i in range(300)]
    cells += [(b"8", "o", "age", base, b"41"), (b"8", "o", "age", base, b"40"),
              (b"8", "o", "age", None, b""), (b"9", "h", "email", base, b"x@y")]
    df = spark.createDataFrame(cells, "row_key binary, family string, qualifier string, "
                                      "cell_ts timestamp, value binary")
    want = brute_force_history(cells)
    for parts in (1, 4, 16):
        got = sorted((tuple(r) for r in cell_history(df, parts).collect()), key=repr)
        assert got == want


def test_a_second_source_adds_to_the_table(spark, tmp_folder):
    table = BatchLogTable(spark, f"{tmp_folder}/t", ["k"], "k string, v bigint")
    day = lambda *rows: spark.createDataFrame(rows, "k string, v bigint")
    assert table.commit(day(("a", 1), ("b", 1)), 0, "first")
    assert table.commit(day(("b", 2)), 0, "second") and not table.commit(day(("b", 9)), 0, "second")
    table.compact()
    assert table.commit(day(("c", 3)), 0, "third")
    assert {r.k: r.v for r in table.read().collect()} == {"a": 1, "b": 2, "c": 3}


def test_written_cells_come_after_future_versions(spark, tmp_folder):
    import datetime as dt
    store = CellStore(spark, f"{tmp_folder}/store")
    schema = "row_key binary, family string, qualifier string, cell_ts timestamp, value binary"
    spark.createDataFrame([(b"1", "o", "city", dt.datetime(2090, 1, 1), b"old")], schema).write.parquet(store.path)
    store.put(spark.createDataFrame([(b"1", "o", "city", b"new")], "row_key binary, family string, qualifier string, value binary"))
    assert [bytes(r.value) for r in store.current_view().collect()] == [b"new"]


def test_progress_counts_only_with_its_data(spark, tmp_folder, monkeypatch):
    # Made-up topic records: one partition, offset and amount each.
    table = BatchLogTable(spark, f"{tmp_folder}/t", ["k"], "k string, v bigint")
    topic = spark.createDataFrame([(0, n, 2 ** n) for n in range(6)], "topic_partition int, log_offset long, v long")
    source = {"name": "old"}
    monkeypatch.setattr(table, "_name", lambda batch, _: f"{source['name']}-{batch}")

    def merge(batch, offsets):
        records = table.new_records(topic.where(topic.log_offset.isin(list(offsets))))
        return table.commit(records.selectExpr("'x' as k", "v"), batch, records=records)

    total = lambda: sum(r.v for r in table.read_sum().collect())
    merge(0, [0, 1, 4])
    # The stream dies when its next batch is written, but not yet marked.
    monkeypatch.setattr(type(spark), "createDataFrame", lambda *a, **k: (_ for _ in ()).throw(RuntimeError("crash")))
    try:
        merge(1, [2])
    except RuntimeError:
        pass
    monkeypatch.undo()
    monkeypatch.setattr(table, "_name", lambda batch, _: f"{source['name']}-{batch}")
    assert total() == 1 + 2 + 16
    source["name"] = "new"
    assert merge(0, range(5)) and total() == 31
    table.compact(resolve="sum")
    assert not merge(0, range(5)) and merge(1, [5]) and total() == 63
