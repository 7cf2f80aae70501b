"""Keyed tables that stay correct under reruns, on plain parquet folders.

Spark cannot overwrite a parquet folder it is reading, and a stream may run
a micro-batch again after a failure. A merge-on-read layout handles both:

``BatchLogTable``
    Each batch writes its rows into its own ``batch_id=N`` folder, replacing
    that folder on a rerun, and may record a commit marker so a committed
    batch is skipped. Readers resolve one row per key (the row with the
    highest batch or order value, or the sum over batches). Writes cost
    O(batch); reads merge the latest compacted snapshot with newer batches.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from edgetally.functions import whole_sum
from edgetally.operators.joins import require_small


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


RANGES = "topic_partition int, first bigint, last bigint"


def offset_ranges(records: DataFrame) -> DataFrame:
    """Runs of consecutive offsets among topic records: topic_partition, first and last."""
    offsets = records.select("topic_partition", "log_offset").distinct()
    nth = F.row_number().over(Window.partitionBy("topic_partition").orderBy("log_offset"))
    return (offsets.withColumn("run", F.col("log_offset") - nth).groupBy("topic_partition", "run")
            .agg(F.min("log_offset").alias("first"), F.max("log_offset").alias("last")).drop("run"))


class BatchLogTable:
    """Per-batch deltas with resolution on read."""

    def __init__(self, spark: SparkSession, path: str, key: list[str], schema: str | T.StructType):
        self.spark, self.path, self.key = spark, path.rstrip("/"), key
        self.schema = spark.createDataFrame([], schema).schema

    def _name(self, batch_id: int, source: str | None) -> str:
        """A batch is known by what wrote it and its number there. A stream's id comes
        from its checkpoint, so a new checkpoint is another source."""
        source = source or self.spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "job"
        return f"{source}-{int(batch_id)}"

    def _place(self, name: str) -> int:
        """The batch's place in the table, fixed at its first attempt: later batches of any
        source come after it. Sources may take turns but not write at the same time."""
        path = f"{self.path}/_places/{name}"
        known = _read_or_none(self.spark, path)
        row = known.first() if known is not None else None
        if row is None:
            row = (time.time_ns() // 1000,)
            self.spark.createDataFrame([row], "place bigint").write.mode("overwrite").parquet(path)
        return row[0]

    def write(self, df: DataFrame, batch_id: int, source: str | None = None) -> None:
        """Store ``df`` as batch ``batch_id`` of its source, replacing an earlier attempt."""
        cols = [f.name for f in self.schema.fields]
        place = self._place(self._name(batch_id, source))
        df.select(*cols).write.mode("overwrite").parquet(f"{self.path}/batch_id={place}")

    def commit(self, df: DataFrame, batch_id: int, source: str | None = None,
               records: DataFrame | None = None) -> bool:
        """Add a batch once: skipped (False) when it is committed already.

        The rows go to a folder of their own; they count from the moment that a marker names it.
        The marker also says which ``records`` (topic_partition, log_offset) the batch has read,
        so progress and data appear together. What a crash leaves without a marker is ignored.
        """
        if self.is_committed(batch_id, source):
            return False
        name, place = self._name(batch_id, source), time.time_ns() // 1000
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(f"{self.path}/batch_id={place}")
        ranges = self.spark.createDataFrame([], RANGES) if records is None else offset_ranges(records)
        marker = self.spark.createDataFrame([(place, name.rsplit("-", 1)[0])], "place bigint, source string").join(
            ranges, F.lit(True), "left")
        marker.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/_commits/batch={name}")
        return True

    def is_committed(self, batch_id: int, source: str | None = None) -> bool:
        """Looks at this batch's marker only."""
        return _read_or_none(self.spark, f"{self.path}/_commits/batch={self._name(batch_id, source)}") is not None

    def new_records(self, records: DataFrame) -> DataFrame:
        """Topic records that no other source has committed; a source knows its own progress."""
        marks = _read_or_none(self.spark, f"{self.path}/_commits")
        if marks is None:
            return records
        source = self._name(0, None).rsplit("-", 1)[0]
        others = marks.where((F.col("source") != source) & F.col("first").isNotNull()).select(
            F.col("topic_partition").alias("_p"), "first", "last")
        read = (F.col("topic_partition") == F.col("_p")) & F.col("log_offset").between(F.col("first"), F.col("last"))
        return records.join(F.broadcast(require_small(others)), read, "left_anti")

    def _rows(self) -> DataFrame | None:
        """Snapshot rows (stamped with its batch id) plus newer batches."""
        cols = [f.name for f in self.schema.fields]
        raw = _read_or_none(self.spark, self.path)
        if raw is None:
            return None
        upto = self._snapshot_upto()
        if upto is not None:
            raw = raw.where(F.col("batch_id") > upto)
        marks = _read_or_none(self.spark, f"{self.path}/_commits")
        if marks is not None:
            places = marks.where(F.col("place") > (upto or 0)).select("place").distinct().collect()
            raw = raw.where(F.col("batch_id").isin([r["place"] for r in places]))
        if upto is None:
            return raw.select(*cols, "batch_id")
        base = (self.spark.read.schema(self.schema).parquet(f"{self.path}/_snapshots/upto={upto}")
                .withColumn("batch_id", F.lit(upto)))
        return base.unionByName(raw.select(*cols, "batch_id"))

    def read(self, order: str = "batch_id") -> DataFrame:
        """One row per key: the row with the largest ``order`` value.

        Starts from the latest compacted snapshot, when there is one, and
        reads only the batches written after it (pruned by ``batch_id``).
        """
        cols = [f.name for f in self.schema.fields]
        rows = self._rows()
        if rows is None:
            return self.spark.createDataFrame([], self.schema)
        rest = [c for c in cols if c not in self.key]
        best = F.max_by(F.struct(*rest), order)
        resolved = rows.groupBy(*self.key).agg(best.alias("_r")).select(*self.key, "_r.*")
        return resolved.select(*cols)

    def read_sum(self) -> DataFrame:
        """One row per key with every other column summed over the batches:
        each batch holds its contribution, and the table is their total."""
        cols = [f.name for f in self.schema.fields]
        rows = self._rows()
        if rows is None:
            return self.spark.createDataFrame([], self.schema)
        rest = [c for c in cols if c not in self.key]
        totals = rows.groupBy(*self.key).agg(*[whole_sum(c).alias(c) for c in rest])
        return totals.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])

    def _snapshot_upto(self) -> int | None:
        snaps = _read_or_none(self.spark, f"{self.path}/_snapshots")
        if snaps is None or "upto" not in snaps.columns:
            return None
        return snaps.agg(F.max("upto")).first()[0]

    def compact(self, resolve: str = "latest", order: str = "batch_id") -> int | None:
        """Write the resolved content (``latest`` by ``order``, or ``sum``) as
        a snapshot up to the latest batch, so later reads merge only newer
        batches. Returns that batch id."""
        rows = self._rows()
        if rows is None:
            return None
        upto = rows.agg(F.max("batch_id")).first()[0]
        if upto is None or upto == self._snapshot_upto():
            return upto
        content = self.read_sum() if resolve == "sum" else self.read(order)
        content.write.mode("overwrite").parquet(f"{self.path}/_snapshots/upto={int(upto)}")
        return upto
