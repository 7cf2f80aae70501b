"""Assign rows to shards by jump consistent hashing.

Lamping and Veach's jump hash needs no table of ring positions: key and shard
count alone decide the shard, and when a shard is appended only the rows that it
takes over move, one in (n + 1) on average.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.llm.numbering import number_rows
from edgetally.sources.tables import read_table

ROW_OVERHEAD = 16


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0, of each 64-bit key."""
    state = keys.astype(np.uint64, copy=True)
    shard = np.zeros(len(state), dtype=np.int64)
    moving = np.arange(len(state))
    with np.errstate(over="ignore"):
        while len(moving):
            state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
            draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1.0
            target = np.floor((shard[moving] + 1) * (2.0 ** 31 / draw)).astype(np.int64)
            stays = target >= shards
            moving = moving[~stays]
            shard[moving] = target[~stays]
    return shard


def with_shard(df: DataFrame, key: str, shards: int, name: str = "shard") -> DataFrame:
    """Add the shard of each row. Equal keys share a shard; a null key is a key too."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    @F.pandas_udf("int")
    def place(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy().view(np.uint64), shards).astype(np.int32))

    return df.withColumn(name, place(F.xxhash64(F.col(f"`{key}`"))))


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Shard and slot of every document, for a writer that lays out training shards.

    Returns doc_id, size (UTF-8 bytes and a fixed overhead), text_crc32, law, shard,
    slot (0, 1, 2, ... within the shard in doc_id order) and grown_shard (the shard
    if one more is appended). A null text counts as empty. Repeated rows keep a slot
    each. Columns beyond doc_id and text are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.length(text) + ROW_OVERHEAD).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    placed = with_shard(with_shard(rows, "doc_id", shards), "doc_id", shards + 1, "grown_shard")
    return (number_rows(placed, ["shard"], ["doc_id", "text_crc32"], "slot")
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents laid out over 40 training shards."""
    return shard_documents(read_table(spark, tables_dir, "documents"))
