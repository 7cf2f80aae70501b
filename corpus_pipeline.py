"""From raw documents to token files for training, in five stages.

Each stage is written as Parquet and read again before the next one, so a lost cluster
repeats one stage at most. The last stage's files are token files as read by
``edgetally.llm.tokenfiles``, in the order of the mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgetally.llm import decontamination, mixing, neardup, quality, tokenfiles
from edgetally.session import shared_dir
from edgetally.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return quality.keep_good(docs, read_table(spark, tables_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return neardup.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return decontamination.remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixing.mix_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return tokenfiles.encode_blocks(docs, tokenfiles.file_order(docs))


STAGES = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the blocks of the token files."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = shared_dir(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
