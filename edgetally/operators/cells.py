"""Wide-column cells: rows to cells, current views and typed scans.

A cell is ``(row_key binary, family, qualifier, cell_ts, value binary)``; a
cell may hold several versions and the latest ``cell_ts`` is current.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgetally.functions import parse_int
from edgetally.session import ensure_checkpoint_dir

PROFILE_FAMILY = "o"
PROFILE_FIELDS = ["name", "age", "city"]
CELL_KEY = ["row_key", "family", "qualifier"]


def rows_to_cells(rows: DataFrame, id_col: str = "id", fields: list[str] | None = None,
                  family: str = PROFILE_FAMILY, seq_col: str = "profile_seq") -> DataFrame:
    """One cell per non-null, non-empty field: ``seq, row_key, family,
    qualifier, value`` with key and value as UTF-8 bytes."""
    fields = fields or PROFILE_FIELDS
    long = rows.unpivot([seq_col, id_col], fields, "qualifier", "_v")
    return (long.where(F.col("_v").isNotNull() & (F.col("_v") != ""))
            .select(seq_col, F.encode(id_col, "UTF-8").alias("row_key"),
                    F.lit(family).alias("family"), "qualifier",
                    F.encode("_v", "UTF-8").alias("value")))


def current_cells(cells: DataFrame) -> DataFrame:
    """The latest version of each cell: ``row_key, family, qualifier, value``."""
    return (cells.groupBy(*CELL_KEY).agg(F.max_by("value", "cell_ts").alias("value")))


def winning_writes(cells: DataFrame, seq_col: str = "profile_seq") -> DataFrame:
    """When several rows write one cell, the highest sequence wins."""
    return cells.groupBy(*CELL_KEY).agg(F.max_by("value", seq_col).alias("value"))


def overlay(current: DataFrame, written: DataFrame) -> DataFrame:
    """Written cells replace current ones; cells not written keep theirs."""
    kept = current.join(written.select(*CELL_KEY), CELL_KEY, "left_anti")
    return written.select(*CELL_KEY, "value").unionByName(kept.select(*CELL_KEY, "value"))


def scan_family(cells: DataFrame, family: str = PROFILE_FAMILY,
                fields: list[str] | None = None,
                decoders: dict[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """Typed rows of one family: ``id`` and one column per field.

    One aggregate per row key takes each field's latest version; a missing
    or empty current value gives null, and row keys with no value are left
    out. The family filter reaches the parquet scan. Values are UTF-8 text, except
    those of fields that ``decoders`` names, which read the stored bytes their own way.
    """
    fields = fields or PROFILE_FIELDS
    wanted = cells.where((F.col("family") == family) & F.col("qualifier").isin(*fields))
    aggs = []
    for q in fields:
        mine = F.col("qualifier") == q
        latest = F.max_by(F.when(mine, F.col("value")), F.when(mine, F.col("cell_ts")))
        aggs.append(F.when(F.length(latest) > 0, latest).alias(q))
    typed = wanted.groupBy("row_key").agg(*aggs)
    any_value = F.coalesce(*[F.col(q) for q in fields]).isNotNull()
    text = lambda value: F.decode(value, "UTF-8")
    return typed.where(any_value).select(text("row_key").alias("id"), *[
        (decoders or {}).get(q, text)(F.col(q)).alias(q) for q in fields])


def text_ages(cells: DataFrame) -> DataFrame:
    """The current, non-empty ages of the profile family, as stored, and as an integer ``age``.

    ``age`` is null where the value is no 32-bit integer in UTF-8 text.
    """
    stored = cells.where((F.col("family") == PROFILE_FAMILY) & (F.col("qualifier") == "age"))
    text = F.try_validate_utf8(F.col("value").cast("string"))
    return current_cells(stored).where(F.length("value") > 0).withColumn("age", parse_int(text))


HISTORY_ORDER = CELL_KEY + ["cell_ts", "value"]


def cell_history(cells: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Every version of every cell in time order.

    Output ``id, family, qualifier, version, cell_ts, value, replaced_value,
    is_current``: ``version`` counts from 1 (oldest) within the cell,
    ``replaced_value`` is the value that was current just before this write
    (null for the first version) and ``is_current`` marks the newest version.
    Versions are ordered by ``cell_ts`` then value, nulls first.

    Numbering runs as a prefix scan rather than a window, so a cell with any
    number of versions is split across tasks: rows are range-partitioned on
    the cell key and version order and pinned with a reliable checkpoint.
    Pass one reports, per partition, its first and last cell key and the
    length and last value of its trailing run (one small row each); the
    driver chains those into the run each partition continues and the key
    the next one starts with; pass two numbers each partition's batches.
    """
    spark = cells.sparkSession
    ensure_checkpoint_dir(spark)
    keyed = cells.select(*HISTORY_ORDER, F.to_json(F.struct(
        F.hex("row_key").alias("r"), "family", "qualifier")).alias("_k"))
    ranged = (keyed.repartitionByRange(num_partitions, *HISTORY_ORDER) if num_partitions
              else keyed.repartitionByRange(*HISTORY_ORDER))
    pinned = (ranged.sortWithinPartitions(*HISTORY_ORDER).withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))

    def summarize(batches):
        first = last = last_value = part = None
        rows = trailing = 0
        for pdf in batches:
            if len(pdf) == 0:
                continue
            k, part = pdf["_k"].to_numpy(dtype=object), int(pdf["_part"].iloc[0])
            if first is None:
                first = k[0]
            same_tail = k == k[-1]
            run = len(k) if same_tail.all() else len(k) - int(np.flatnonzero(~same_tail)[-1]) - 1
            trailing = trailing + run if (run == len(k) and k[-1] == last) else run
            last, last_value, rows = k[-1], pdf["value"].iloc[-1], rows + len(k)
        if rows:
            yield pd.DataFrame({"pid": [part], "first": [first],
                                "last": [last], "rows": [rows], "trailing": [trailing],
                                "last_value": [last_value]})

    parts = sorted(pinned.mapInPandas(
        summarize, "pid int, first string, last string, rows bigint, trailing bigint, "
                   "last_value binary").collect(), key=lambda r: r["pid"])
    seeds: dict[int, tuple] = {}
    carry = (None, 0, None)
    for i, p in enumerate(parts):
        following = parts[i + 1]["first"] if i + 1 < len(parts) else None
        seeds[p["pid"]] = carry + (following,)
        if p["trailing"] == p["rows"] and p["first"] == carry[0]:
            carry = (carry[0], carry[1] + p["rows"], p["last_value"])
        else:
            carry = (p["last"], p["trailing"], p["last_value"])

    schema = T.StructType(pinned.schema.fields + [
        T.StructField("version", T.LongType(), False),
        T.StructField("replaced", T.BinaryType()),
        T.StructField("is_current", T.BooleanType(), False),
    ])

    def number(batches):
        key = count = value = following = None

        def finish(pdf, next_key):
            nonlocal key, count, value
            k = pdf["_k"].to_numpy(dtype=object)
            v = pdf["value"].to_numpy(dtype=object)
            before = np.empty(len(k), dtype=object)
            before[0], before[1:] = key, k[:-1]
            starts = k != before
            run = np.cumsum(starts)
            pos = np.arange(len(k)) - np.maximum.accumulate(np.where(starts, np.arange(len(k)), -1))
            version = np.where(run == 0, pos + count, pos + 1)
            prior = np.empty(len(k), dtype=object)
            prior[0], prior[1:] = value, v[:-1]
            prior[starts] = None
            after = np.empty(len(k), dtype=object)
            after[:-1], after[-1] = k[1:], next_key
            out = pdf.copy()
            out["version"] = version.astype(np.int64)
            out["replaced"] = prior
            out["is_current"] = k != after
            key, count, value = k[-1], int(version[-1]), v[-1]
            return out

        pending = None
        for pdf in batches:
            if len(pdf) == 0:
                continue
            if pending is None:
                key, count, value, following = seeds[int(pdf["_part"].iloc[0])]
            else:
                yield finish(pending, pdf["_k"].iloc[0])
            pending = pdf
        if pending is not None:
            yield finish(pending, following)

    numbered = pinned.mapInPandas(number, schema)
    return numbered.select(F.decode("row_key", "UTF-8").alias("id"), "family", "qualifier",
                           "version", "cell_ts", F.decode("value", "UTF-8").alias("value"),
                           F.decode("replaced", "UTF-8").alias("replaced_value"), "is_current")
