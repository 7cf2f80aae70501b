"""Interleave sources so that every stretch of the data follows target weights.

Each source's rows are cut into blocks. Proportionate-fair (Pfair) scheduling gives
block k of a source with weight w the window from floor(k / w) to ceil((k + 1) / w);
taking the open window with the earliest deadline in each time slot keeps every
source within one block of its share at every moment.

Weights are whole units per period, so the schedule repeats and only one period is
worked out. A source that runs out leaves its later slots empty, and the others
keep their proportions to each other. Everything is built-in column code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from edgetally.llm.numbering import number_rows
from edgetally.sources.tables import read_table

PERIOD = 1000
BLOCK_ROWS = 8
TEMPERATURE = 0.7


def tempered_weights(docs: DataFrame, temperature: float = TEMPERATURE) -> DataFrame:
    """One row per source: its number of rows to the power ``temperature``, as weight."""
    return docs.groupBy("source").agg(F.pow(F.count(F.lit(1)), F.lit(temperature)).alias("weight"))


def period_schedule(weights: DataFrame, period: int = PERIOD) -> DataFrame:
    """Slots of one period: source, units (its blocks per period), turn and slot.

    ``weights`` has a row per source. Weights are rounded to whole units of
    1 / ``period``, one unit at least; null and negative weights count as 0.
    """
    total = F.sum("weight").over(Window.partitionBy())
    units = (weights.select("source", F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).alias("weight"))
             .withColumn("units", F.greatest(F.lit(1), F.coalesce(
                 F.round(F.col("weight") / F.nullif(total, F.lit(0.0)) * period), F.lit(1))).cast("long")))
    one = units.groupBy().agg(F.sort_array(F.collect_list(F.struct("source", "units"))).alias("sources"),
                              F.sum("units").alias("slots")).where("slots > 0")
    picks = F.expr("""
        aggregate(
            sequence(0L, slots - 1),
            named_struct('done', transform(sources, s -> 0L), 'picks', cast(array() as array<int>)),
            (state, t) -> transform(array(array_min(transform(sources, (s, i) -> named_struct(
                    'deadline', if((state.done[i] * slots) div s.units <= t,
                                   ((state.done[i] + 1) * slots + s.units - 1) div s.units,
                                   9223372036854775807L),
                    'source', i)))),
                next -> named_struct(
                    'done', transform(state.done, (d, i) -> d + if(i = next.source, 1L, 0L)),
                    'picks', concat(state.picks, array(next.source))))[0],
            state -> state.picks)""")
    slots = (one.select("sources", F.posexplode(picks).alias("slot", "pick"))
             .select(F.expr("sources[pick].source").alias("source"),
                     F.expr("sources[pick].units").alias("units"), F.col("slot").cast("long").alias("slot"),
                     F.size("sources").alias("n_sources")))
    turn = F.row_number().over(Window.partitionBy("source").orderBy("slot")) - 1
    length = F.count(F.lit(1)).over(Window.partitionBy())
    return slots.select("source", "units", turn.cast("long").alias("turn"), "slot", length.alias("slots"))


def mixing_schedule(docs: DataFrame, weights: DataFrame | None = None, block_rows: int = BLOCK_ROWS,
                    period: int = PERIOD) -> DataFrame:
    """Position of every document in the mixture.

    Returns doc_id, source, block (of its source, from 0), time_slot (the block's slot
    in the unending schedule) and position (0, 1, 2, ... over all documents). Within a
    source, documents come in a pseudo-random order fixed by doc_id. A null source is a
    source of its own. Repeated rows each have a position. No document is left out.
    Without ``weights`` the target is each source's size to the power 0.7. A source that
    ``weights`` does not name has weight 0, which the rounding lifts to one unit.
    """
    rows = docs.select("doc_id", "source")
    present = tempered_weights(rows)
    if weights is not None:
        wanted = weights.groupBy(F.col("source").alias("_s")).agg(F.sum("weight").alias("_w"))
        present = (present.join(wanted, F.col("source").eqNullSafe(F.col("_s")), "left")
                   .select("source", F.coalesce("_w", F.lit(0.0)).alias("weight")))
    plan = period_schedule(present, period).select(
        F.col("source").alias("_source"), "units", "turn", "slot", "slots")
    units = plan.where("turn = 0").select(F.col("_source").alias("_of"), F.col("units").alias("_units"))
    numbered = (number_rows(rows.withColumn("_mix", F.xxhash64("doc_id")), ["source"], ["_mix", "doc_id"], "_row")
                .withColumn("block", F.expr(f"_row div {int(block_rows)}")))
    timed = (numbered.join(units, F.col("source").eqNullSafe(F.col("_of")))
             .withColumn("_turn", F.expr("block % _units"))
             .join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_turn") == F.col("turn")))
             .select("doc_id", "source", "block", "_row",
                     F.expr("(block div units) * slots + slot").alias("time_slot")))
    return (number_rows(timed, [], ["time_slot", "_row"], "position")
            .select("doc_id", "source", "block", "time_slot", "position"))


def mix_documents(docs: DataFrame, weights: DataFrame | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The same rows and columns, ordered by their position in the mixture.

    The result is range-partitioned and sorted by position: written to files, their
    names and row order follow the mixture. Rows that share a doc_id stay together.
    """
    places = (mixing_schedule(docs, weights, block_rows)
              .groupBy(F.col("doc_id").alias("_id")).agg(F.min("position").alias("_position")))
    return (docs.join(places, F.col("doc_id").eqNullSafe(F.col("_id")))
            .repartitionByRange("_position").sortWithinPartitions("_position")
            .select(*[F.col(f"`{c}`") for c in docs.columns]))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mixing position of every document."""
    return mixing_schedule(read_table(spark, tables_dir, "documents"))
