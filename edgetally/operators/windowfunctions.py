"""User functions over whole event-time windows, in batch and in streams.

A function works in three steps, so that every row of a window reaches it while a busy window
is still shared by many tasks: ``accumulate`` turns rows into a small state for each window,
``merge`` joins states of the same window, and ``finish`` turns the last state into the result.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgetally.operators.extensions import map_frames, on_whole_groups, window_apply

#: States that a task holds before it passes them on.
HELD_STATES = 100_000


class WindowFunction(NamedTuple):
    """Three steps over pandas frames of many windows at once.

    Every frame has ``group``, the key column and ``window_start``, and each result must have one
    row for each of them. Times are microseconds since 1970.
    """
    accumulate: Callable[[pd.DataFrame, list[str]], pd.DataFrame]
    merge: Callable[[pd.DataFrame, list[str]], pd.DataFrame]
    finish: Callable[[pd.DataFrame, list[str]], pd.DataFrame]
    #: Columns of the state and of the result, besides the group's.
    state: str
    schema: str


def _fields(rows: DataFrame, columns: str) -> list[T.StructField]:
    return rows.sparkSession.createDataFrame([], columns).schema.fields


def window_states(rows: DataFrame, key: str, ts: str, window_s: int, function: WindowFunction) -> DataFrame:
    """One state per window and task: key, window_start, the state's columns and ``seen``, a time
    in the window: the latest that the task has met, or the window's start if that lies elsewhere."""
    group = [key, "window_start"]
    start = F.timestamp_seconds(F.floor(F.unix_micros(ts) / (window_s * 1_000_000)) * window_s)
    schema = T.StructType([rows.schema[key], T.StructField("window_start", T.TimestampType()),
                           *_fields(rows, function.state), T.StructField("seen", T.TimestampType())])
    span = window_s * 1_000_000

    def accumulate(frames):
        held, size, latest = [], 0, None

        def states():
            whole = function.merge(pd.concat(held, ignore_index=True), group) if len(held) > 1 else held[0]
            seen = whole["window_start"]
            return whole.assign(seen=seen.where(seen != latest // span * span, latest))[schema.names]

        for frame in frames:
            if frame.empty:
                continue
            held.append(function.accumulate(frame, group))
            size += len(held[-1])
            latest = max(frame[ts].max(), latest or frame[ts].max())
            if size > HELD_STATES:
                whole = states()
                held, size = [whole.drop(columns="seen")], len(whole)
                if size > HELD_STATES // 2:
                    yield whole
                    held, size = [], 0
        if held:
            yield states()

    return map_frames(rows.where(F.col(ts).isNotNull()).withColumn("window_start", start), accumulate, schema)


def apply_to_windows(rows: DataFrame, key: str, ts: str, window_s: int, function: WindowFunction) -> DataFrame:
    """Run ``function`` over every window of ``window_s`` seconds and each key; rows without a time are left out."""
    group = [key, "window_start"]
    states = window_states(rows, key, ts, window_s, function).drop("seen")
    schema = T.StructType([rows.schema[key], T.StructField("window_start", T.TimestampType()), *_fields(rows, function.schema)])
    return window_apply(states, key, "window_start", window_s,
                        lambda frame: function.finish(function.merge(frame, group), group), schema)


def apply_to_stream(rows: DataFrame, key: str, ts: str, window_s: int, function: WindowFunction,
                    allowed_disorder: str = "10 seconds") -> DataFrame:
    """The same over a stream, in append mode: a window's result comes once, when it has closed.

    States are made before the shuffle, so a busy key sends one row per window and task, and are
    kept until event time, less ``allowed_disorder``, has passed the window's end; later rows of
    the window are dropped. The function then runs over many closed windows at once. ``rows``
    must not have a watermark of their own.
    """
    group, kept = [key, "window_start"], [f.name for f in _fields(rows, function.state)]
    closed = (window_states(rows, key, ts, window_s, function).withWatermark("seen", allowed_disorder)
              .groupBy(key, F.window("seen", f"{window_s} seconds").alias("_window"))
              .agg(F.collect_list(F.struct(*kept)).alias("_states"))
              .select(key, F.col("_window.start").alias("window_start"), F.inline("_states")))
    schema = T.StructType([rows.schema[key], T.StructField("window_start", T.TimestampType()), *_fields(rows, function.schema)])
    return map_frames(closed, on_whole_groups(lambda frame: function.finish(function.merge(frame, group), group),
                                              group, schema.names), schema)
