"""A wide-column cell store on parquet.

Rows are cell versions ``(row_key, family, qualifier, cell_ts, value)``;
puts append new versions stamped with the write time, so the latest version
is current and cells not written keep their value. A live HBase table would
take the same cells through ``foreachPartition`` puts.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.operators.cells import CELL_KEY, current_cells

CELL_COLUMNS = ["row_key", "family", "qualifier", "cell_ts", "value"]


class CellStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def put(self, cells: DataFrame) -> None:
        """Append one new version per written cell (``row_key, family,
        qualifier, value``; one row per cell), stamped later than every stored
        version, also those dated in the future."""
        stamp = F.timestamp_micros(F.lit(self._next_time()))
        cells.select(*CELL_KEY, stamp.alias("cell_ts"), "value").select(*CELL_COLUMNS).write.mode("append").parquet(self.path)

    def _next_time(self) -> int:
        """A time, in microseconds, after that of every version. It is noted beside the cells,
        so only the first put looks through the versions that others have stored."""
        noted, newest = f"{self.path}/_clock", None
        try:
            newest = self.spark.read.parquet(noted).agg(F.max("micros")).first()[0]
        except AnalysisException:
            pass  # no put so far
        if newest is None:
            try:
                newest = self.cells().agg(F.unix_micros(F.max("cell_ts"))).first()[0]
            except AnalysisException:
                pass  # nothing stored yet
        now = max(time.time_ns() // 1000, (newest or 0) + 1)
        self.spark.createDataFrame([(now,)], "micros bigint").coalesce(1).write.mode("overwrite").parquet(noted)
        return now

    def cells(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def current_view(self) -> DataFrame:
        return current_cells(self.cells())
