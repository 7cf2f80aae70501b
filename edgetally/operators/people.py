"""People CSV lines: ``name,age,work`` with a header, parsed against a
declared schema; lines that do not fit go to a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetally.functions import parse_int

PEOPLE_SCHEMA = "name string, age int, work string"
_TEXT_SCHEMA = "name string, age string, work string, _corrupt string"
_CSV_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt",
                "quote": '"', "escape": '"'}

REJECT_FIELDS, REJECT_AGE = "fields", "age"


def parse_people(lines: DataFrame) -> DataFrame:
    """Classify numbered lines (``file_path, line_no, line``).

    Line 1 is the header; a trailing carriage return is not data; empty
    lines are skipped. A data line needs exactly 3 fields after quote
    handling (checked by the CSV parser) and an age that is empty or a 32-bit
    integer after trimming spaces. Adds ``name, age, work, reject_reason``.
    """
    text = F.regexp_replace("line", "\r\\z", "")
    data = lines.where((F.col("line_no") > 1) & (text != "")).withColumn("_text", text)
    rec = F.from_csv("_text", _TEXT_SCHEMA, _CSV_OPTIONS)
    df = data.withColumn("_r", rec)
    age_text = F.trim("_r.age")
    age = parse_int(age_text)
    age_ok = F.col("_r.age").isNull() | (age_text == "") | age.isNotNull()
    reason = (F.when(F.col("_r._corrupt").isNotNull(), F.lit(REJECT_FIELDS))
              .when(~age_ok, F.lit(REJECT_AGE)))
    return df.select("file_path", "line_no", "line", F.col("_r.name").alias("name"),
                     age.alias("age"), F.col("_r.work").alias("work"),
                     reason.alias("reject_reason"))


def accepted_people(lines: DataFrame) -> DataFrame:
    """``file_path, line_no, name, age, work`` for lines that fit the schema."""
    return (parse_people(lines).where(F.col("reject_reason").isNull())
            .select("file_path", "line_no", "name", "age", "work"))


def people_rejects(lines: DataFrame) -> DataFrame:
    return (parse_people(lines).where(F.col("reject_reason").isNotNull())
            .select("file_path", "line_no", "line", F.col("reject_reason").alias("reason")))


def select_positions(people: DataFrame, positions: list[int]) -> DataFrame:
    """Columns of the declared schema chosen by position (from 0), bound to
    the file's own column order, after the ``file_path, line_no`` keys."""
    names = [f.strip().split(" ")[0] for f in PEOPLE_SCHEMA.split(",")]
    return people.select("file_path", "line_no", *[names[i] for i in positions])


def as_records(people: DataFrame) -> DataFrame:
    """``person`` record column with fields in file order."""
    return people.select("file_path", "line_no",
                         F.struct("name", "age", "work").alias("person"))


def people_per_work(people: DataFrame) -> DataFrame:
    """People count and mean age per occupation, trimmed and lower-cased."""
    return (people.groupBy(F.lower(F.trim("work")).alias("work"))
            .agg(F.count(F.lit(1)).alias("people"), F.avg("age").alias("avg_age")))
