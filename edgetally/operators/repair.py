"""Find what a store holds wrongly, and send just that."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgetally.operators.cells import CELL_KEY, PROFILE_FAMILY
from edgetally.session import ensure_checkpoint_dir
from edgetally.sources.documents import to_documents
from edgetally.sources.writers import RowWriter, send_rows

DOC_ID = ["time", "domain"]


def wrong_documents(docs: DataFrame, traffic: DataFrame) -> DataFrame:
    """Minutes whose document is missing or holds another traffic than it should.

    ``docs`` has doc_id and doc, ``traffic`` the true time, domain and traffic. Returns time,
    domain, indexed_traffic (null without a document) and traffic.
    """
    held = docs.select("doc_id", F.from_json("doc", "traffic bigint")["traffic"].alias("indexed_traffic"),
                       F.lit(True).alias("held"))
    joined = traffic.withColumn("doc_id", F.concat_ws("-", *DOC_ID)).join(held, "doc_id", "left")
    right = F.col("held").isNotNull() & F.col("indexed_traffic").eqNullSafe(F.col("traffic"))
    return joined.where(~right).select(*DOC_ID, "indexed_traffic", "traffic")


def repair_traffic_index(docs: DataFrame, traffic: DataFrame, open_writer: Callable[[], RowWriter]) -> DataFrame:
    """Send the documents that ``wrong_documents`` finds, and return its rows.

    The writer gets ``doc_id, doc`` and must replace documents by id. Documents that are right
    are not sent, so a second run sends none, and a run after a failure only what is left.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    wrong = wrong_documents(docs, traffic).checkpoint()
    send_rows(to_documents(wrong, DOC_ID, [*DOC_ID, "traffic"]), open_writer)
    return wrong


def student_cells(students: DataFrame) -> DataFrame:
    """The cells that each student (id, name, age) should have; an empty name asks for none."""
    text = F.explode(F.create_map(F.lit("name"), F.col("name"), F.lit("age"), F.col("age").cast("string")))
    return (students.select(F.encode(F.col("id").cast("string"), "UTF-8").alias("row_key"),
                            F.lit(PROFILE_FAMILY).alias("family"), text.alias("qualifier", "text"))
            .where(F.length("text") > 0).select(*CELL_KEY, F.encode("text", "UTF-8").alias("value")))


def differing_cells(wanted: DataFrame, cells: DataFrame) -> DataFrame:
    """Wanted cells that the store lacks or whose current value differs in any byte.

    Adds old_value and cell_ts: a time for the new version, now or just after the current one
    if that lies in the future. Only the families that are wanted are read.
    """
    families = [r[0] for r in wanted.select("family").distinct().collect()]
    current = (cells.where(F.col("family").isin(families)).groupBy(*CELL_KEY)
               .agg(F.max(F.struct("cell_ts", "value")).alias("now")))
    after = F.timestamp_micros(F.unix_micros("now.cell_ts") + 1)
    return (wanted.join(current, CELL_KEY, "left").where(~F.col("value").eqNullSafe(F.col("now.value")))
            .select(*CELL_KEY, F.greatest(F.current_timestamp(), after).alias("cell_ts"), "value",
                    F.col("now.value").alias("old_value")))


def sync_students(students: DataFrame, cells: DataFrame, open_writer: Callable[[], RowWriter]) -> DataFrame:
    """Bring a cell store in line with a student table; returns the cells that were written.

    The writer gets ``row_key, family, qualifier, cell_ts, value`` for every cell that is
    missing or differs. All other cells stay. A second run writes nothing.
    """
    ensure_checkpoint_dir(cells.sparkSession)
    changed = differing_cells(student_cells(students), cells).checkpoint()
    send_rows(changed.drop("old_value"), open_writer)
    return changed.select("row_key", "qualifier", "old_value", F.col("value").alias("new_value"))
