"""Jobs over comma-separated text lines and number lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from edgetally.operators.tokens import (
    distinct_tokens as distinct_of, flat_tokens, integer_tokens as ints_of,
    normalized_tokens as normalized_of, token_counts,
)
from edgetally.session import shared_dir
from edgetally.sources.files import write_text
from edgetally.sources.tables import read_table


def _text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def flat_map_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flat_tokens(_text(spark, tables_dir))


def normalized_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalized_of(_text(spark, tables_dir))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences per exact token; partial counts combine before the shuffle,
    so frequent words cost one row per task."""
    return token_counts(flat_tokens(_text(spark, tables_dir)))


def distinct_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_of(flat_tokens(_text(spark, tables_dir)))


def integer_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ints_of(read_table(spark, tables_dir, "number_lines"))


def text_sink(spark: SparkSession, tables_dir: str, folder: str | None = None,
              writers: int = 2, runs: int = 1) -> DataFrame:
    """Write number lines as text with ``writers`` writers, replacing earlier
    output; returns the folder's lines after ``runs`` runs."""
    folder = folder or shared_dir(spark, "text-sink")
    lines = read_table(spark, tables_dir, "number_lines")
    for _ in range(runs):
        write_text(lines, "line", folder, writers)
    return spark.read.option("lineSep", "\n").text(folder).select(F.col("value").alias("line"))


def observed_row_count(spark: SparkSession, tables_dir: str, folder: str | None = None,
                       metric: str = "lines_to_sink") -> DataFrame:
    """Write text lines to a text sink while counting them as a named metric;
    the count is read after the write finishes."""
    folder = folder or shared_dir(spark, "observed-sink")
    observation = Observation(metric)
    lines = _text(spark, tables_dir).select("line")
    lines.observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").text(folder)
    rows = observation.get["rows"]
    return spark.createDataFrame([(metric, rows)], "metric string, rows bigint")
