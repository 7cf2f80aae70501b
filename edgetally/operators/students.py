"""Parsing ``id,name,age`` lines into student records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetally.functions import parse_int, split_all

REJECT_ID, REJECT_AGE = "id", "age"


def parse_students(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``id, name, age, short, reject_reason``.

    A line of fewer than 3 fields is the default record (0, null, 0). Else id
    and age are 32-bit integers after trimming spaces, the name is kept as
    written and extra fields are ignored; an unparseable id (checked first)
    or age gives a reject reason.
    """
    parts = split_all(value, ",")
    df = lines.withColumn("_p", parts)
    short = F.size("_p") < 3
    pid, page = parse_int(F.get("_p", 0)), parse_int(F.get("_p", 2))
    return df.select(
        "*",
        F.when(short, F.lit(0)).otherwise(pid).alias("id"),
        F.when(short, F.lit(None).cast("string")).otherwise(F.get("_p", 1)).alias("name"),
        F.when(short, F.lit(0)).otherwise(page).alias("age"),
        short.alias("short"),
        F.when(short, F.lit(None).cast("string"))
         .when(pid.isNull(), F.lit(REJECT_ID))
         .when(page.isNull(), F.lit(REJECT_AGE)).alias("reject_reason"),
    ).drop("_p")


def accepted_students(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    parsed = parse_students(lines)
    return parsed.where(F.col("reject_reason").isNull()).select("id", "name", "age", *(keep or []))


def student_rejects(lines: DataFrame) -> DataFrame:
    parsed = parse_students(lines)
    return (parsed.where(F.col("reject_reason").isNotNull())
            .select("line_id", "value", F.col("reject_reason").alias("reason")))


def latest_students(records: DataFrame) -> DataFrame:
    """One row per id: the record with the largest ``line_id``."""
    best = F.max_by(F.struct("name", "age", "line_id"), "line_id")
    return (records.groupBy("id").agg(best.alias("_r"))
            .select("id", "_r.name", "_r.age", "_r.line_id"))
