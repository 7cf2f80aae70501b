"""Gapless numbering of rows in sorted order, per group, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgetally.session import ensure_checkpoint_dir

LOCAL_BITS = 33


def number_rows(df: DataFrame, group: list[str], order: list[str | Column], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each group, in the given order.

    Rows are range-partitioned by group and order, so a group that holds a third of
    all rows spans many tasks. The identifier that Spark gives to sorted rows holds
    the partition and the row's place in it; a reliable checkpoint pins it, and only
    one total per (partition, group) is summed up to seed the next partition.
    Rows that tie in ``order`` get different numbers in any order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = [F.col(f"`{c}`") for c in group] + [F.col(f"`{c}`") if isinstance(c, str) else c for c in order]
    placed = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
              .withColumn("_place", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("_place", LOCAL_BITS)
    totals = (placed.groupBy(part.alias("_part"), *[F.col(f"`{c}`").alias(f"_g{i}") for i, c in enumerate(group)])
              .agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows")))
    earlier = (Window.partitionBy(*[f"_g{i}" for i in range(len(group))]).orderBy("_part")
               .rowsBetween(Window.unboundedPreceding, -1))
    seeds = totals.select("_part", *[f"_g{i}" for i in range(len(group))],
                          (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    match = part == F.col("_part")
    for i, c in enumerate(group):
        match = match & F.col(f"`{c}`").eqNullSafe(F.col(f"_g{i}"))
    return (placed.join(seeds, match)
            .withColumn(name, F.col("_place") + F.col("_shift"))
            .select(*[F.col(f"`{c}`") for c in df.columns], name))
