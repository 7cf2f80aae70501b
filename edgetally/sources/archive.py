"""Partitioned archives that hold every record once, however it is delivered."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Up to so many partitions are named in the filter on what is already archived.
NAMED_PARTITIONS = 1000


def append_once(df: DataFrame, path: str, partition: str, keys: list[str]) -> None:
    """Append the rows of ``df`` whose ``keys`` the archive lacks, in folders by ``partition``.

    Copies of a record must agree in ``partition``: only the partitions that ``df`` touches are
    searched for them, and there only the keys. A run that died half-way, a repeated batch or
    copies in different batches leave the same archive. One writer at a time.

    Rows are ranged by partition and key, so a large partition is written by many tasks, and
    the files' key ranges let later batches skip most of them.
    """
    spark, new = df.sparkSession, df.distinct()
    try:
        held = spark.read.schema(df.schema).parquet(path)
        touched = [r[0] for r in df.select(partition).distinct().limit(NAMED_PARTITIONS + 1).collect()]
        if len(touched) <= NAMED_PARTITIONS:
            held = held.where(F.col(partition).isin(touched))
        least = df.agg(*[F.min(k).alias(k) for k in keys]).first()
        for k in keys:
            if least[k] is not None:
                held = held.where(F.col(k) >= least[k])
        new = new.join(held.select(*keys), keys, "left_anti").select(*df.columns)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    order = [partition, *keys]
    new.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("append").partitionBy(partition).parquet(path)
