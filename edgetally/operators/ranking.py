"""Limits, first-n and top-n per group.

``row_number() <= n`` over a group window is planned as a window group limit:
each map task keeps only n rows per group before the shuffle, so a huge group
costs n rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_n(df: DataFrame, order: list[Column | str], n: int = 10) -> DataFrame:
    """The first ``n`` rows in a total order (a per-task top-n, then a merge)."""
    return df.orderBy(*order).limit(n)


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column | str], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order``, numbered from 1
    with no shared numbers; include a unique tie-breaker in ``order`` for a
    repeatable result."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n)
            .withColumn(rank_col, F.col(rank_col).cast("int")))
