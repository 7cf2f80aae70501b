"""Row maps, filters and tag routing over counter records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EVEN, ODD = "even", "odd"


def add_one(df: DataFrame) -> DataFrame:
    """``lane, n, value = n + 1``."""
    return df.select("lane", "n", (F.col("n") + 1).alias("value"))


def add_one_above(df: DataFrame, threshold: int = 5) -> DataFrame:
    return add_one(df).where(F.col("value") > threshold)


def even_values(df: DataFrame) -> DataFrame:
    """Rows whose ``n`` is even; ``%`` keeps the dividend's sign, so negative
    odd values give -1 and are excluded too."""
    return df.where(F.col("n") % 2 == 0).select("lane", "n", "emitted_at")


def tag_parity(df: DataFrame) -> DataFrame:
    """A ``tags`` list per row naming its output: ``even`` or ``odd``."""
    even = F.col("n") % 2 == 0
    tags = F.array_compact(F.array(F.when(even, F.lit(EVEN)), F.when(~even, F.lit(ODD))))
    return df.select("lane", "n", tags.alias("tags"))


def select_tag(tagged: DataFrame, tag: str) -> DataFrame:
    return tagged.where(F.array_contains("tags", tag)).select("lane", "n")
