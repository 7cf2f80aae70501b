"""Sessions: windows that grow with each record and end after a gap without one."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgetally.functions import whole_sum


def merge_sessions(rows: DataFrame, keys: list[str], ts: str, gap_s: int,
                   values: dict[str, tuple[Column, Callable[[str], Column]]]) -> DataFrame:
    """Longest runs of records of one key, each at most ``gap_s`` seconds after the one before.

    Returns the keys, started and ended (times of the first and last record) and ``values``.
    Each of these is an aggregate over records, and a function that merges such aggregates.

    Records of one key in the same stretch of ``gap_s`` seconds always share a session. They
    are merged before the shuffle, so a key that holds much of the log costs a row for each
    stretch and task, and sorting a key's stretches replaces sorting its records.
    """
    at = F.unix_micros(ts)
    stretches = rows.groupBy(*keys, F.floor(at / (gap_s * 1_000_000)).alias("_stretch")).agg(
        F.min(ts).alias("started"), F.max(ts).alias("ended"),
        *[first.alias(name) for name, (first, _) in values.items()])
    in_order = Window.partitionBy(*keys).orderBy("_stretch")
    silence = F.unix_micros("started") - F.lag(F.unix_micros("ended")).over(in_order)
    opened = stretches.withColumn("_opens", F.coalesce(silence > gap_s * 1_000_000, F.lit(True)).cast("int"))
    numbered = opened.withColumn("_session", F.sum("_opens").over(in_order))
    return (numbered.groupBy(*keys, "_session")
            .agg(F.min("started").alias("started"), F.max("ended").alias("ended"),
                 *[merge(name).alias(name) for name, (_, merge) in values.items()]).drop("_session"))


def viewer_sessions(rows: DataFrame, gap_s: int = 1800) -> DataFrame:
    """Visits of each client address to each domain: ip, domain, started, ended, requests, traffic."""
    return merge_sessions(rows, ["ip", "domain"], "event_ts", gap_s, {
        "requests": (F.count(F.lit(1)), F.sum), "traffic": (whole_sum("traffic"), whole_sum)})
