"""A document index keyed by ``doc_id`` on parquet.

Documents are ``(doc_id, doc)`` with ``doc`` a JSON text. Upserts are
idempotent: a repeated id replaces the earlier document, and writing the
same batch again leaves the index as it was. Backed by ``BatchLogTable``.
A live search cluster would take the same ``(doc_id, doc)`` rows through
``foreachBatch`` and its bulk index call with the id as the document id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.sources.upserts import BatchLogTable

DOC_SCHEMA = "doc_id string, doc string"


def to_documents(df: DataFrame, id_parts: list[str], fields: list[str]) -> DataFrame:
    """``doc_id`` = id parts joined by ``-``; ``doc`` = JSON of ``fields``."""
    doc_id: Column = F.concat_ws("-", *[F.col(c) for c in id_parts])
    return df.select(doc_id.alias("doc_id"), F.to_json(F.struct(*fields)).alias("doc"))


class DocumentIndex:
    def __init__(self, spark: SparkSession, path: str):
        self._log = BatchLogTable(spark, path, ["doc_id"], DOC_SCHEMA)

    def upsert(self, docs: DataFrame, batch_id: int, source: str | None = None) -> None:
        """Store a batch; the same batch of the same source replaces itself."""
        self._log.write(docs, batch_id, source)

    def read(self) -> DataFrame:
        """Current content: per id, the document of the latest batch."""
        return self._log.read()

    def compact(self) -> None:
        """Fold the batches written so far into one snapshot."""
        self._log.compact()
