"""User-function extension points for logic column expressions cannot state.

* ``window_apply``: a function sees a key, its event-time window and the
  window's rows (grouped pandas).
* ``map_partitions_with``: one resource opened per data partition and always
  closed, around an Arrow-batched function.
* ``filter_by_side_file``: a file shipped to every task and read once there.
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def map_frames(df: DataFrame, run: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
               schema: T.StructType) -> DataFrame:
    """``mapInPandas`` with times as microseconds since 1970 (integers), both ways.

    pandas keeps times in nanoseconds, which end in the year 2262; a log may hold any date.
    """
    def plain(f: T.StructField) -> T.StructField:
        return T.StructField(f.name, T.LongType()) if isinstance(f.dataType, T.TimestampType) else f

    def as_(fields, change):
        return [change(f.name).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
                for f in fields]

    # pandas makes numbers of a column that has only nulls.
    texts = {f.name: object for f in schema.fields if isinstance(f.dataType, T.StringType)}

    def typed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (frame.astype(texts) for frame in run(frames))

    out = df.select(*as_(df.schema.fields, F.unix_micros)).mapInPandas(typed, T.StructType([plain(f) for f in schema.fields]))
    return out.select(*as_(schema.fields, F.timestamp_micros))


def on_whole_groups(fn: Callable[[pd.DataFrame], pd.DataFrame], group: list[str],
                    names: list[str]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Pass batches, in which a group's rows follow one another, to ``fn`` as frames of whole groups."""
    def tail_mask(pdf: pd.DataFrame) -> pd.Series:
        mask = pd.Series(True, index=pdf.index)
        for c in group:
            v = pdf[c].iloc[-1]
            mask &= pdf[c].isna() if pd.isna(v) else pdf[c].eq(v)
        return mask

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for pdf in batches:
            if pdf.empty:
                continue
            if held:
                first = pdf.iloc[:1]
                same = all(first[c].iloc[0] == held[0][c].iloc[0] for c in group)
                if same and tail_mask(pdf).all():
                    held.append(pdf)
                    continue
                pdf = pd.concat(held + [pdf], ignore_index=True)
                held = []
            tail = tail_mask(pdf)
            ready = pdf[~tail]
            held = [pdf[tail]]
            if len(ready):
                yield fn(ready)[names]
        if held:
            yield fn(pd.concat(held, ignore_index=True))[names]

    return run


def window_apply(rows: DataFrame, key: str, ts_col: str, window_s: int,
                 fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str | T.StructType) -> DataFrame:
    """Run a user function over whole (key, event-time window) groups.

    ``fn`` receives a pandas frame holding one or more complete windows --
    every row of each, with the ``key`` column and ``window_start``; times are
    microseconds since 1970 -- and returns a frame matching ``schema``. Write it
    with ``frame.groupby([...])`` to stay vectorized, or wrap a function of
    one window with ``per_window``.

    The rows are hash-partitioned on (key, window) and sorted within each
    partition, then streamed through Arrow batches; a window reaches ``fn``
    only once its last row has passed, so a task holds one open window plus
    one batch. Where windows are too large for that, use ``windowfunctions``.
    """
    start = F.timestamp_seconds(F.floor(F.unix_seconds(ts_col) / window_s) * window_s)
    df = rows.withColumn("window_start", start)
    group = [key, "window_start"]
    out_schema = (schema if isinstance(schema, T.StructType)
                  else rows.sparkSession.createDataFrame([], schema).schema)

    grouped = df.repartition(*group).sortWithinPartitions(*group)
    return map_frames(grouped, on_whole_groups(fn, group, out_schema.names), out_schema)


def per_window(fn: Callable[[object, object, pd.DataFrame], Iterable[tuple]],
               key: str, columns: list[str]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Adapt ``fn(key_value, window_start, rows) -> tuples`` to ``window_apply``."""
    def frame_fn(frame: pd.DataFrame) -> pd.DataFrame:
        group = [c for c in (key, "window_start")]
        out: list[tuple] = []
        for gkey, rows in frame.groupby(group, sort=False, dropna=False):
            out.extend(fn(gkey[0], gkey[1], rows))
        return pd.DataFrame(out, columns=columns)
    return frame_fn


def map_partitions_with(df: DataFrame, open_resource: Callable[[], object],
                        fn: Callable[[object, pd.DataFrame], pd.DataFrame],
                        schema: str | T.StructType) -> DataFrame:
    """Apply ``fn(resource, batch)`` to each Arrow batch of a partition.

    ``open_resource`` runs once when a partition starts; the resource's
    ``close()`` runs when the partition ends, also when it fails.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = open_resource()
        try:
            for pdf in batches:
                yield fn(resource, pdf)
        finally:
            with contextlib.suppress(AttributeError):
                resource.close()

    if isinstance(schema, str):
        schema = df.sparkSession.createDataFrame([], schema).schema
    return map_frames(df, run, schema)


def read_side_file_lines(paths: Iterable[str]) -> set[str]:
    """All lines of shipped text files, exact text.

    Lines end with a newline; only that newline is removed, so spaces and a
    carriage return inside a value are kept.
    """
    lines: set[str] = set()
    for path in paths:
        with open(path, encoding="utf-8", newline="") as f:
            text = f.read()
        if not text:
            continue
        if text.endswith("\n"):
            text = text[:-1]
        lines.update(text.split("\n"))
    return lines


def ship_files(spark: SparkSession, folder: str, fmt: str) -> list[str]:
    """Send the files of a written table to every executor; returns the names tasks pass to ``SparkFiles.get``.

    Files are added one by one, as a cluster takes no local folders.
    """
    paths = spark.read.format(fmt).load(folder).inputFiles()
    for path in paths:
        spark.sparkContext.addFile(path)
    return [path.rsplit("/", 1)[-1] for path in paths]


def ship_side_file(df: DataFrame, column: str, folder: str) -> list[str]:
    """Write one text line per row of ``column`` to ``folder`` with a single
    writer and ship it with ``ship_files``."""
    df.select(column).coalesce(1).write.mode("overwrite").text(folder)
    return ship_files(df.sparkSession, folder, "text")


def filter_by_side_file(df: DataFrame, column: str, shipped: list[str], keep_listed: bool) -> DataFrame:
    """Keep rows whose ``column`` is (or is not) a line of the shipped files.

    Each task reads the files once and uses the set for all its batches.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import SparkFiles
        listed = read_side_file_lines(SparkFiles.get(name) for name in shipped)
        for pdf in batches:
            hit = pdf[column].isin(listed)
            yield pdf[hit] if keep_listed else pdf[~hit]

    return map_frames(df, run, df.schema)
