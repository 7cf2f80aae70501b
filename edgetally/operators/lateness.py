"""Per-record event-time lateness, as a stream with bounded disorder sees it.

Records arrive in a total order (broker time, partition, offset). The
watermark before a record is the largest event time of all earlier records
minus the allowed disorder; a record is late when its window has ended at or
before that watermark.

The running maximum is a prefix scan over the whole log. It runs in parallel:
the rows are range-partitioned on the arrival order and sorted within each
partition, then pinned with a reliable checkpoint so two passes see the same
partitions. Pass one takes each partition's maximum event time (one small row
per partition); the driver turns those into exclusive prefix maxima; pass two
scans each partition with vectorized ``numpy.maximum.accumulate`` seeded by
that prefix. The partition number is stored with the rows, so the result may be
coalesced or united with others. No step holds more than one partition, so a burst of traffic in
one second is split across tasks like any other range.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgetally.session import ensure_checkpoint_dir

ARRIVAL_ORDER = ["broker_ts", "topic_partition", "log_offset"]


def mark_late(rows: DataFrame, allowed_disorder_s: int = 10, window_s: int = 60,
              order: list[str] | None = None, ts_col: str = "event_ts",
              num_partitions: int | None = None) -> DataFrame:
    """Add ``watermark`` (null before the first record) and ``late`` columns.

    ``rows`` must hold the ``order`` columns and ``ts_col``. The result keeps
    every input row.
    """
    order = order or ARRIVAL_ORDER
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    ranged = (rows.repartitionByRange(num_partitions, *order) if num_partitions
              else rows.repartitionByRange(*order))
    pinned = (ranged.sortWithinPartitions(*order).withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))

    maxima = pinned.groupBy("_part").agg(F.unix_micros(F.max(ts_col)).alias("m")).collect()
    prefix: dict[int, int | None] = {}
    running = None
    for row in sorted(maxima, key=lambda r: r["_part"]):
        prefix[row["_part"]] = running
        if row["m"] is not None:
            running = row["m"] if running is None else max(running, row["m"])

    disorder, window = allowed_disorder_s * 1_000_000, window_s * 1_000_000
    kept = [f for f in pinned.schema.fields if f.name != "_part"]
    schema = T.StructType(kept + [
        T.StructField("watermark", T.TimestampType()),
        T.StructField("late", T.BooleanType(), False),
    ])
    none = np.iinfo(np.int64).min // 2

    def scan(batches):
        carry = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            if carry is None:
                seed = prefix[batch.column("_part")[0].as_py()]
                carry = none if seed is None else seed
            times = batch.column(ts_col).cast(pa.timestamp("us", "UTC")).cast(pa.int64())
            ts = times.fill_null(none).to_numpy(zero_copy_only=False)
            before = np.maximum(np.concatenate(([carry], np.maximum.accumulate(ts)[:-1])), carry)
            carry = max(int(before[-1]), int(ts[-1]))
            unmarked = before == none
            mark = before - disorder
            late = ~unmarked & ((ts // window) * window + window <= mark) & (ts != none)
            yield pa.RecordBatch.from_arrays(
                [batch.column(f.name) for f in kept]
                + [pa.array(mark, mask=unmarked).cast(pa.timestamp("us", "UTC")), pa.array(late)],
                names=schema.names)

    return pinned.mapInArrow(scan, schema)
