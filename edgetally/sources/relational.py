"""Relational tables over JDBC, and a parquet stand-in with the same rows.

``read_jdbc`` splits the query across tasks on a numeric column, so each row
is read exactly once. ``append_jdbc`` inserts rows with batched statements
per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str,
              lower: int, upper: int, num_partitions: int,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Parallel read: ``num_partitions`` range queries on ``partition_column``."""
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                           upperBound=upper, numPartitions=num_partitions,
                           properties=properties or {})


def append_jdbc(df: DataFrame, url: str, table: str,
                properties: dict[str, str] | None = None, batch_size: int = 1000) -> None:
    """Insert every row; never updates. Replays insert again (at least once)."""
    (df.write.mode("append").option("batchsize", batch_size)
       .jdbc(url, table, properties=properties or {}))


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to a parquet table folder (the offline stand-in)."""
    df.write.mode("append").parquet(path)
