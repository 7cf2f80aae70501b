"""Text files: plain line reads, numbered lines, and text sinks."""

from __future__ import annotations

import re
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def relative_path(file_path: Column, root: str) -> Column:
    """``file_path`` below ``root``, with a leading slash (``/a/b.txt``)."""
    base = (urlparse(root).path or root).rstrip("/")
    return F.regexp_extract(file_path, re.escape(base) + r"(/.*)$", 1)


def _path_col(root: str | None) -> Column:
    path = F.col("_metadata.file_path")
    return relative_path(path, root) if root else path


def read_lines(spark: SparkSession, paths: str | list[str], recursive: bool = False,
               relative_to: str | None = None) -> DataFrame:
    """One row per line, ``file_path, line``, empty lines included.

    Without ``recursive`` only the files directly in each folder are read;
    subfolders are skipped. Globs are allowed. Lines end at ``\\n`` only, so a
    carriage return stays part of its line.
    """
    reader = spark.read.option("lineSep", "\n")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    df = reader.text(paths if isinstance(paths, list) else [paths])
    return df.select(_path_col(relative_to).alias("file_path"), F.col("value").alias("line"))


def read_numbered_lines(spark: SparkSession, paths: str | list[str], recursive: bool = True,
                        relative_to: str | None = None) -> DataFrame:
    """``file_path, line_no, line`` with line numbers from 1 within each file.

    Large files are split across tasks. Each split's rows carry a
    monotonically increasing id that keeps file order; a small table of
    (file, split start, first id, row count) gives each split the number of
    lines before it, so numbering needs no sort of the data.
    """
    reader = spark.read.option("lineSep", "\n")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    raw = reader.text(paths if isinstance(paths, list) else [paths]).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    splits = raw.groupBy("_file", "_block").agg(F.min("_row").alias("_first"),
                                                 F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = raw.join(splits, ["_file", "_block"])
    path = relative_path(F.col("_file"), relative_to) if relative_to else F.col("_file")
    return numbered.select(
        path.alias("file_path"),
        (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("int").alias("line_no"),
        "line",
    )


def write_text(df: DataFrame, column: str, folder: str, writers: int) -> None:
    """Write one line per row into ``folder`` with ``writers`` output tasks,
    replacing what an earlier run left there."""
    df.select(column).repartition(writers).write.mode("overwrite").text(folder)
