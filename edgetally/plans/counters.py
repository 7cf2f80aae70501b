"""Row maps and filters over counter records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgetally.operators.counters import add_one, add_one_above
from edgetally.sources.tables import read_table


def map_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    return add_one(read_table(spark, tables_dir, "counter_ticks"))


def filter_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return add_one_above(read_table(spark, tables_dir, "counter_ticks"), 5)
