"""Access-log parsing.

A good line has seven tab-separated fields and a trailing tab:
``app, country, level, time, ip, domain, traffic``. Parsing never fails: every
line is either valid, filtered out (level other than M, or the zero time), or
rejected with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgetally.functions import day_label, parse_long, split_all, strict_timestamp
from edgetally.sources.archive import append_once

# Field positions of a log line, counting from 0.
APP, COUNTRY, LEVEL, TIME, IP, DOMAIN, TRAFFIC = range(7)
MIN_FIELDS = 7

RECORD_KEYS = ["topic_partition", "log_offset"]
LOG_ROW = ["topic_partition", "log_offset", "event_ts", "domain", "traffic"]

REJECT_FIELDS = "fields"
REJECT_TIME = "time"
REJECT_TRAFFIC = "traffic"


def _is_m(level: Column) -> Column:
    return level.isin("M", "m")


def annotate(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add parsed fields and the classification of each line.

    Added columns: ``has_fields`` (at least 7 fields), ``app``, ``country``, ``level``, ``event_ts``, ``ip``, ``domain``, ``traffic``,
    ``valid`` (level M, real time other than the epoch, 64-bit traffic) and
    ``reject_reason`` (``fields``, ``time`` or ``traffic``; null when the line
    parses). Traffic is only examined on M lines.
    """
    # Generators are optimization barriers: expressions above one are not
    # rewritten onto its input. The first splits each line once; the second
    # parses the fields once; later filters read the parsed columns.
    split = lines.select("*", F.inline(F.array(F.struct(split_all(value, "\t").alias("_parts")))))
    parts = F.col("_parts")
    fields = F.struct(
        F.coalesce(F.size(parts) >= MIN_FIELDS, F.lit(False)).alias("has_fields"),
        F.get(parts, APP).alias("app"),
        F.get(parts, COUNTRY).alias("country"),
        F.get(parts, LEVEL).alias("level"),
        strict_timestamp(F.get(parts, TIME)).alias("event_ts"),
        F.get(parts, IP).alias("ip"),
        F.get(parts, DOMAIN).alias("domain"),
        parse_long(F.get(parts, TRAFFIC)).alias("traffic"),
    )
    df = split.select("*", F.inline(F.array(fields))).drop("_parts")
    real_time = F.col("event_ts").isNotNull() & (F.unix_micros("event_ts") != 0)
    valid = F.col("has_fields") & _is_m(F.col("level")) & real_time & F.col("traffic").isNotNull()
    reason = (F.when(~F.col("has_fields"), F.lit(REJECT_FIELDS))
              .when(F.col("event_ts").isNull(), F.lit(REJECT_TIME))
              .when(_is_m(F.col("level")) & F.col("traffic").isNull(), F.lit(REJECT_TRAFFIC)))
    return df.select("*", valid.alias("valid"), reason.alias("reject_reason"))


def valid_log_rows(lines: DataFrame, keep: list[str] | None = None,
                   extra: list[str] | None = None) -> DataFrame:
    """Typed rows of the valid lines: topic_partition, log_offset, event_ts,
    domain, traffic, plus any ``keep`` input columns and ``extra`` parsed
    fields (such as ``ip`` or ``level``)."""
    keep = keep or []
    extra = extra or []
    wanted = [c for c in RECORD_KEYS + keep if c in lines.columns] + ["value"]
    parsed = annotate(lines.select(*dict.fromkeys(wanted)))
    return parsed.where("valid").select(*LOG_ROW, *keep, *extra)


def log_rejects(lines: DataFrame) -> DataFrame:
    """One row per line that cannot be parsed: topic_partition, log_offset,
    value unchanged, and the first failing check as ``reason``."""
    parsed = annotate(lines.select(*RECORD_KEYS, "value"))
    return (parsed.where(F.col("reject_reason").isNotNull())
            .select(*RECORD_KEYS, "value", F.col("reject_reason").alias("reason")))


def dedup_records(df: DataFrame) -> DataFrame:
    """Keep one row per (topic_partition, log_offset).

    Re-read copies of a record are identical, so any survivor is right. Apply
    after parsing when only valid rows matter: the shuffle then carries the
    narrow typed rows rather than raw lines.
    """
    return df.distinct()


STAGED_SCHEMA = ("topic_partition int, log_offset bigint, broker_ts timestamp, event_ts timestamp, "
                 "domain string, traffic bigint, value string, reason string, outcome string")


def stage_log(lines: DataFrame, folder: str) -> None:
    """Parse the raw log once into a staged table with two partitions.

    ``outcome=valid`` holds the narrow typed rows (with the arrival time
    ``broker_ts`` when the input has it) and ``outcome=reject`` the rejected
    lines with their reasons; filtered-out lines are dropped. Jobs
    that need both outputs read the raw log once, and later reads touch only
    the narrow rows they need (partition pruning on ``outcome``).
    """
    arrival = F.col("broker_ts") if "broker_ts" in lines.columns else F.lit(None).cast("timestamp")
    parsed = annotate(lines.select(*RECORD_KEYS, arrival.alias("broker_ts"), "value"))
    valid = F.col("valid")
    staged = parsed.where(valid | F.col("reject_reason").isNotNull()).select(
        *RECORD_KEYS, "broker_ts", "event_ts", "domain", "traffic",
        F.when(~valid, F.col("value")).alias("value"),
        F.col("reject_reason").alias("reason"),
        F.when(valid, F.lit("valid")).otherwise(F.lit("reject")).alias("outcome"))
    staged.write.mode("overwrite").partitionBy("outcome").parquet(folder)


def staged_valid_rows(spark, folder: str, keep: list[str] | None = None) -> DataFrame:
    staged = spark.read.schema(STAGED_SCHEMA).parquet(folder)
    return staged.where(F.col("outcome") == "valid").select(*LOG_ROW, *(keep or []))


def staged_rejects(spark, folder: str) -> DataFrame:
    staged = spark.read.schema(STAGED_SCHEMA).parquet(folder)
    return staged.where(F.col("outcome") == "reject").select(*RECORD_KEYS, "value", "reason")


ARCHIVE_FIELDS = ["app", "country", "level", "ip", "domain", "traffic"]
ARCHIVE_SCHEMA = ("day string, topic_partition int, log_offset bigint, broker_ts timestamp, event_ts timestamp, "
                  "app string, country string, level string, ip string, domain string, traffic bigint")


def archive_log(lines: DataFrame, archive: str, quarantine: str) -> None:
    """Add a batch of raw records to the typed archive, in folders by event day.

    Records that can't be parsed go to the quarantine with their reason, in folders by the day
    of their arrival. Both hold each record once, whichever batches its copies come in.
    """
    parsed = annotate(lines.select(*RECORD_KEYS, "broker_ts", "value")).persist()
    try:
        good = parsed.where("reject_reason is null")
        append_once(good.select(day_label("event_ts").alias("day"), *RECORD_KEYS, "broker_ts", "event_ts",
                                *ARCHIVE_FIELDS), archive, "day", RECORD_KEYS)
        bad = parsed.where("reject_reason is not null")
        append_once(bad.select(day_label("broker_ts").alias("arrival_day"), *RECORD_KEYS, "value",
                               F.col("reject_reason").alias("reason")), quarantine, "arrival_day", RECORD_KEYS)
    finally:
        parsed.unpersist()
