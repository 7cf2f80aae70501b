"""Jobs over the access log: parsing, rejects, per-minute traffic, lateness,
rollups and reports."""

from __future__ import annotations

import uuid

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.functions import hour_label, minute_label
from edgetally.operators.accesslog import (
    ARCHIVE_SCHEMA, LOG_ROW, archive_log, dedup_records, log_rejects, stage_log, staged_valid_rows, valid_log_rows,
)
from edgetally.operators.lateness import ARRIVAL_ORDER, mark_late
from edgetally.operators.ranking import first_n, top_n_per_group
from edgetally.operators.sessions import viewer_sessions as sessions_of
from edgetally.operators.traffic import (
    distinct_ips_per_hour, error_rate_per_minute, hourly_daily_rollup,
    traffic_per_minute, traffic_quantiles_per_hour, traffic_surges,
)
from edgetally.operators.windowfunctions import WindowFunction, apply_to_windows
from edgetally.session import shared_dir, use_utc
from edgetally.sources.documents import DocumentIndex, to_documents
from edgetally.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, "access_lines")


def access_log_parse(spark: SparkSession, tables_dir: str, stage_dir: str | None = None) -> DataFrame:
    """Typed valid rows: topic_partition, log_offset, event_ts, domain, traffic.

    Parsed into a staged table whose ``outcome=reject`` partition is the
    rejects output (a fresh shared folder unless ``stage_dir`` is given).
    """
    folder = stage_dir or shared_dir(spark, "access-staged")
    stage_log(_lines(spark, tables_dir), folder)
    return staged_valid_rows(spark, folder)


def malformed_log_lines(spark: SparkSession, tables_dir: str, rejects_dir: str | None = None) -> DataFrame:
    """Rejects table: lines that fail to parse, with the first failing check,
    written to ``rejects_dir`` (a fresh shared folder by default) and read back."""
    folder = rejects_dir or shared_dir(spark, "access-rejects")
    log_rejects(_lines(spark, tables_dir)).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def domain_traffic_per_minute(spark: SparkSession, tables_dir: str,
                              stage_dir: str | None = None) -> DataFrame:
    """Traffic per domain per event-time minute over the whole log.

    The raw log is read once: it is parsed into a staged table (a fresh
    shared folder unless ``stage_dir`` is given) whose ``outcome=reject``
    partition is the rejects table; the sums read the narrow valid rows.
    """
    folder = stage_dir or shared_dir(spark, "access-staged")
    stage_log(_lines(spark, tables_dir), folder)
    return traffic_per_minute(staged_valid_rows(spark, folder))


def _marked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows with their lateness. The raw log is parsed once into a
    staged table; sampling and range partitioning read its narrow rows."""
    folder = shared_dir(spark, "access-staged")
    stage_log(_lines(spark, tables_dir), folder)
    rows = staged_valid_rows(spark, folder, keep=["broker_ts"])
    return mark_late(rows, allowed_disorder_s=10, window_s=60, order=ARRIVAL_ORDER)


def domain_traffic_per_minute_on_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute traffic without the records a 10-second watermark drops."""
    return traffic_per_minute(_marked(spark, tables_dir).where(~F.col("late")))


def late_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid records that arrive after their minute window has closed, with
    the watermark each one met."""
    return _marked(spark, tables_dir).where("late").select(*LOG_ROW, "watermark")


def access_lines_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (topic_partition, log_offset)."""
    return dedup_records(_lines(spark, tables_dir))


def domain_traffic_per_minute_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute traffic counting each topic record once."""
    return traffic_per_minute(dedup_records(valid_log_rows(_lines(spark, tables_dir))))


def domain_error_rate_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return error_rate_per_minute(_lines(spark, tables_dir))


def domain_traffic_hourly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_daily_rollup(valid_log_rows(_lines(spark, tables_dir)))


def domain_distinct_ips_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_ips_per_hour(valid_log_rows(_lines(spark, tables_dir), extra=["ip"]))


def domain_traffic_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic_quantiles_per_hour(valid_log_rows(_lines(spark, tables_dir)))


def first_records(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` earliest valid records by event time, then partition and offset."""
    rows = valid_log_rows(_lines(spark, tables_dir))
    return first_n(rows, ["event_ts", "topic_partition", "log_offset"], n)


def first_records_per_domain(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    rows = valid_log_rows(_lines(spark, tables_dir))
    top = top_n_per_group(rows, ["domain"], ["event_ts", "topic_partition", "log_offset"], n,
                          rank_col="position")
    return top.select("domain", "position", "topic_partition", "log_offset", "event_ts", "traffic")


def busiest_minutes_per_domain(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Each domain's ``n`` busiest minutes, ties to the earlier minute."""
    minutes = traffic_per_minute(valid_log_rows(_lines(spark, tables_dir)))
    top = top_n_per_group(minutes, ["domain"], [F.desc("traffic"), F.asc("time")], n)
    return top.select("domain", "rank", "time", "traffic")


def top_domains_per_minute(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` domains with the most traffic in each minute, ties by domain."""
    minutes = traffic_per_minute(valid_log_rows(_lines(spark, tables_dir)))
    top = top_n_per_group(minutes, ["time"], [F.desc("traffic"), F.asc("domain")], n)
    return top.select("time", "rank", "domain", "traffic")


def _first_and_sum(frame: pd.DataFrame, group: list[str]) -> pd.DataFrame:
    """Of each window, the time of its first row and its traffic."""
    rows = frame.rename(columns={"event_ts": "first_ts"})
    return rows.groupby(group, sort=False).agg(first_ts=("first_ts", "min"), traffic=("traffic", "sum")).reset_index()


LABEL_AND_SUM = WindowFunction(accumulate=_first_and_sum, merge=_first_and_sum, finish=lambda frame, group: frame,
                               state="first_ts timestamp, traffic bigint", schema="first_ts timestamp, traffic bigint")


def event_time_window_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute traffic through a user function that every row of a window reaches."""
    rows = valid_log_rows(_lines(spark, tables_dir)).select("domain", "event_ts", "traffic")
    return apply_to_windows(rows, "domain", "event_ts", 60, LABEL_AND_SUM).select(
        minute_label("first_ts").alias("time"), "domain", "traffic")


def domain_traffic_documents(spark: SparkSession, tables_dir: str,
                             index_path: str | None = None) -> DataFrame:
    """Upsert per-minute traffic documents (id ``time-domain``) into an index.

    Each run is a new batch: its documents replace those with the same id, and
    all others stay, so running it again over the same log changes nothing.
    Returns the index content.
    """
    index = DocumentIndex(spark, index_path or shared_dir(spark, "traffic-index"))
    lines = _lines(spark, tables_dir)
    docs = to_documents(traffic_per_minute(valid_log_rows(lines)), ["time", "domain"],
                        ["time", "domain", "traffic"])
    index.upsert(docs, 0, source=f"run-{uuid.uuid4().hex}")
    return index.read()



def country_traffic_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Traffic and record count per client country field per UTC hour, from
    the country field the per-minute job ignores (text as written; may be
    empty)."""
    rows = valid_log_rows(_lines(spark, tables_dir), extra=["country"])
    return (rows.groupBy(F.date_trunc("hour", "event_ts").alias("_hour"), "country")
            .agg(F.sum("traffic").alias("traffic"), F.count(F.lit(1)).alias("lines"))
            .select(hour_label("_hour").alias("hour"), "country", "traffic", "lines"))


def late_share_per_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per domain: valid records, records a 10-second watermark would drop,
    and their share -- the figure for tuning the allowed disorder."""
    marked = _marked(spark, tables_dir)
    return (marked.groupBy("domain")
            .agg(F.count(F.lit(1)).alias("valid_lines"), F.count_if("late").alias("late_lines"))
            .withColumn("late_share", F.col("late_lines") / F.col("valid_lines")))


def viewer_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of client addresses to domains, parted by more than 30 minutes of silence,
    each topic record counted once."""
    return sessions_of(dedup_records(valid_log_rows(_lines(spark, tables_dir), extra=["ip"])))


def domain_traffic_surges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes in which a domain served over three times its mean of the hour before, to
    catch flash crowds, attacks and faulty counters."""
    return traffic_surges(domain_traffic_per_minute_dedup(spark, tables_dir))


def access_log_archive(spark: SparkSession, tables_dir: str, archive: str | None = None,
                       quarantine: str | None = None) -> DataFrame:
    """Archive the whole log by event day, each record once, and read the archive back."""
    archive = archive or shared_dir(spark, "log-archive")
    archive_log(_lines(spark, tables_dir), archive, quarantine or shared_dir(spark, "log-quarantine"))
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive).select(*[c.split()[0] for c in ARCHIVE_SCHEMA.split(", ")])
