"""Join helpers: size-checked shipping and presence-marked outer joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side shipped whole to every task, in bytes.
MAX_SHIPPED_BYTES = 512 << 20


def require_small(df: DataFrame, max_bytes: int = MAX_SHIPPED_BYTES) -> DataFrame:
    """``df`` itself if it may be shipped whole to every task; else an error says so.

    Every value counts as its text's bytes and 16 more.
    """
    size = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 16 for c in df.columns), F.lit(0))
    total = df.agg(F.sum(size.cast("bigint"))).first()[0] or 0
    if total > max_bytes:
        raise ValueError(f"a table of {total} bytes is too large to ship to every task (at most {max_bytes}); "
                         "join it instead")
    return df


def outer_join_marked(left: DataFrame, right: DataFrame, on: str, how: str) -> DataFrame:
    """Equi-join keeping a marker of which sides were present.

    Adds boolean ``_left`` and ``_right`` (null when that side is missing),
    so a missing row can be told apart from a null value in a matched row.
    """
    l = left.withColumn("_left", F.lit(True)).withColumnRenamed(on, "_lk")
    r = right.withColumn("_right", F.lit(True)).withColumnRenamed(on, "_rk")
    return l.join(r, F.col("_lk") == F.col("_rk"), how)
