"""Jobs over student records: wide-column cells and line parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.functions import int32_big_endian, int32_to_bytes
from edgetally.operators.cells import CELL_KEY, cell_history, rows_to_cells as cells_of, scan_family, text_ages
from edgetally.operators.students import student_rejects
from edgetally.session import ensure_checkpoint_dir
from edgetally.sources.cellstore import CellStore
from edgetally.sources.tables import read_table


def rows_to_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student profiles as family ``o`` cells, skipping null and empty values."""
    return cells_of(read_table(spark, tables_dir, "student_profiles"))


def student_cells_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows ``id, name, age, city`` from family ``o`` of the store."""
    return scan_family(read_table(spark, tables_dir, "student_cells"))


def student_cells_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit trail of the store: every version of every student cell in time
    order, numbered, with the value each write replaced and the current one
    marked."""
    return cell_history(read_table(spark, tables_dir, "student_cells"))


def student_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Student lines whose id or age is not a 32-bit integer (batch form)."""
    return student_rejects(read_table(spark, tables_dir, "student_lines"))


def convert_ages(store: CellStore, quarantine: str) -> DataFrame:
    """Rewrite a store's text ages as four-byte integers, once, and read its students back.

    Every current age that is a 32-bit integer gets a new version in binary. Others keep their
    text and are listed in ``quarantine``, which is replaced. Returns id, name, age (integer),
    city and age_bytes; both ages are null for students without a converted one.
    """
    ensure_checkpoint_dir(store.spark)
    ages = text_ages(store.cells()).checkpoint()
    ages.where("age is null").select(*CELL_KEY, "value").write.mode("overwrite").parquet(quarantine)
    converted = ages.where("age is not null")
    store.put(converted.select(*CELL_KEY, int32_to_bytes("age").alias("value")))
    students = scan_family(store.cells(), decoders={"age": lambda stored: stored})
    binary = converted.select(F.decode("row_key", "UTF-8").alias("id"), F.lit(True).alias("binary"))
    age = F.when(F.col("binary"), F.col("age"))
    return students.join(binary, "id", "left").select(
        "id", "name", int32_big_endian(age).alias("age"), "city", age.alias("age_bytes"))
