"""Bounded samples of labelled documents, and the fold that fixes what is held out."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_ROWS = 4000
SAMPLE_BYTES = 24 << 20
#: Texts that take up more than one part in so many of the sample's bytes come last.
LARGEST_SHARE = 16


class Sample(NamedTuple):
    texts: list[str]
    labels: list[int]
    #: Share of label 1 among all labelled rows that may be learned from.
    share: float


def fold(folds: int) -> Column:
    """The remainder of the crc32 of doc_id as text; a null doc_id counts as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learns: Column,
                    rows: int = SAMPLE_ROWS, size: int = SAMPLE_BYTES) -> Sample:
    """Whole texts and 0/1 labels of at most ``rows`` documents of each label, ``size`` bytes in all.

    The documents whose ids hash lowest are taken, so the sample is the same on every run.
    Texts over a sixteenth of ``size`` get the room that the others leave, the shortest first.
    Null labels and texts are skipped. A doc_id with several labels takes the largest, and
    of several texts the first in sort order.
    """
    known = labels.where(F.col(label).isin(0, 1) & learns).groupBy("doc_id").agg(F.max(label).alias("_label"))
    counts = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    turn = [F.xxhash64("doc_id"), F.col("doc_id")]
    picked = (known.where("_label = 1").orderBy(*turn).limit(rows)
              .union(known.where("_label = 0").orderBy(*turn).limit(rows)))
    found = (docs.where("text is not null").join(F.broadcast(picked), "doc_id")
             .groupBy("doc_id", "_label").agg(F.min("text").alias("text")))
    length = F.octet_length("text")
    running = F.sum(length).over(Window.orderBy(F.when(length > size // LARGEST_SHARE, length).otherwise(0), *turn))
    sample = found.withColumn("_size", running).where(F.col("_size") <= size).orderBy("doc_id").collect()
    return Sample([r["text"] for r in sample], [r["_label"] for r in sample],
                  counts.get(1, 0) / max(1, sum(counts.values())))
