"""Time-window aggregates over a time column, for batch and streaming.

Windows are aligned to the epoch and half-open. A sliding window assigns
each row to every window that covers it (``size / slide`` copies), which
Spark plans as an expand before the partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _window(ts: str, size: str, slide: str | None) -> Column:
    return F.window(ts, size, slide) if slide else F.window(ts, size)


def _bounds() -> list[Column]:
    return [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]


def token_counts_per_window(tokens: DataFrame, ts: str, size: str, slide: str | None = None) -> DataFrame:
    """``window_start, window_end, token, count``."""
    return (tokens.groupBy(_window(ts, size, slide), "token").agg(F.count(F.lit(1)).alias("count"))
            .select(*_bounds(), "token", "count"))


def sums_per_window(values: DataFrame, ts: str, size: str, slide: str | None = None,
                    value: str = "value") -> DataFrame:
    """``window_start, window_end, total`` with a 64-bit total."""
    return (values.groupBy(_window(ts, size, slide))
            .agg(F.sum(F.col(value).cast("bigint")).alias("total"))
            .select(*_bounds(), "total"))


def counts_per_window_text(values: DataFrame, ts: str, size: str) -> DataFrame:
    """``window_start, window_end, row_count, description``: each window's
    bounds and how many values it held, also as a sentence."""
    agg = (values.groupBy(_window(ts, size, None)).agg(F.count(F.lit(1)).alias("row_count"))
           .select(*_bounds(), "row_count"))
    text = F.format_string("window [%s, %s) held %d values",
                           F.date_format("window_start", "yyyy-MM-dd HH:mm:ss"),
                           F.date_format("window_end", "yyyy-MM-dd HH:mm:ss"), F.col("row_count"))
    return agg.withColumn("description", text)
