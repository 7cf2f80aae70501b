"""Jobs joining the access log with the domain-owner configuration."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.functions import minute_start
from edgetally.operators.accesslog import LOG_ROW, dedup_records, valid_log_rows
from edgetally.operators.extensions import (
    filter_by_side_file, map_partitions_with, ship_files, ship_side_file,
)
from edgetally.operators.joins import MAX_SHIPPED_BYTES, require_small
from edgetally.operators.owners import (
    contested_domains, dense_minute_grid, domain_key, domain_totals, join_totals_with_owners, owner_map,
    owner_monthly_invoice, owner_traffic, resolve_owners, silent_spans, with_owner,
)
from edgetally.session import ensure_checkpoint_dir, shared_dir, use_utc
from edgetally.sources.tables import read_table


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    return (valid_log_rows(read_table(spark, tables_dir, "access_lines")),
            read_table(spark, tables_dir, "domain_owners"))


def domain_owner_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``config_id, owner`` map per configuration row with a domain.

    The configuration lives in a relational table in production
    (``sources.relational.read_jdbc`` splits it by ``config_id`` so each row is
    read once); here its parquet copy is read, one row per row likewise.
    """
    return owner_map(read_table(spark, tables_dir, "domain_owners"))


def owner_traffic_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, owners = _inputs(spark, tables_dir)
    return owner_traffic(rows, owners, period="minute")


def owner_traffic_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing figure: traffic and record count per owner per UTC day, each
    topic record counted once."""
    rows, owners = _inputs(spark, tables_dir)
    return owner_traffic(dedup_records(rows), owners, period="day")


def owner_traffic_monthly_invoice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly billing summary: per owner and UTC calendar month, traffic,
    record count and distinct active domains, each topic record counted once."""
    rows, owners = _inputs(spark, tables_dir)
    return owner_monthly_invoice(dedup_records(rows), owners)


def contested_domain_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Domains claimed by several users, with the user billed now and the
    traffic at stake, each topic record counted once; for settling invoices."""
    rows, owners = _inputs(spark, tables_dir)
    return contested_domains(dedup_records(rows), owners)


def domain_silent_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of minutes in which a registered domain served nothing, to show
    outages and unused registrations; the span is that of the whole log."""
    rows, owners = _inputs(spark, tables_dir)
    ensure_checkpoint_dir(spark)
    minute = F.unix_seconds(minute_start("event_ts")) / 60
    heard = rows.select(domain_key("domain").alias("domain"), minute.cast("bigint").alias("minute")).distinct().checkpoint()
    first, last = heard.agg(F.min("minute"), F.max("minute")).first()
    if first is None:
        return spark.createDataFrame([], "domain string, silent_from string, silent_to string, minutes bigint")
    return silent_spans(heard, owners, first, last)


def _join(spark: SparkSession, tables_dir: str, how: str) -> DataFrame:
    rows, owners = _inputs(spark, tables_dir)
    return join_totals_with_owners(domain_totals(rows), owners, how)


def join_inner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _join(spark, tables_dir, "inner")


def join_left_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _join(spark, tables_dir, "left")


def join_right_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _join(spark, tables_dir, "right")


def join_full_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _join(spark, tables_dir, "full")


def dense_domain_minute_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every registered domain times every minute of the log span.

    The log is read once: its per-minute sums are checkpointed to the shared
    folder, the span's first and last minutes (two scalars) are read from
    that small table, and the grid is generated on the executors.
    """
    rows, owners = _inputs(spark, tables_dir)
    ensure_checkpoint_dir(spark)
    per_minute = (rows.groupBy(minute_start("event_ts").alias("_minute"), "domain")
                  .agg(F.sum("traffic").alias("traffic"))).checkpoint(eager=True)
    bounds = per_minute.agg(F.min("_minute").alias("lo"), F.max("_minute").alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], "time string, domain string, traffic bigint")
    return dense_minute_grid(per_minute, owners, bounds["lo"], bounds["hi"])


def broadcast_owner_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid record with its domain's owner; the resolved owner table is
    shipped whole to every task (after a size check)."""
    rows, owners = _inputs(spark, tables_dir)
    return with_owner(rows, owners).select(*LOG_ROW, "user_id")


class OwnerLookup:
    """A lookup resource over a resolved owner table shipped to every worker as parquet.

    Opened once per partition: it reads the table into a dict; ``close``
    releases it.
    """

    def __init__(self, names: list[str]):
        import pyarrow.dataset as ds
        from pyspark import SparkFiles
        table = ds.dataset([SparkFiles.get(name) for name in names], format="parquet").to_table(
            columns=["domain_key", "user_id"])
        self.owners = dict(zip(table.column("domain_key").to_pylist(),
                               table.column("user_id").to_pylist()))

    def lookup(self, keys: pd.Series) -> pd.Series:
        return keys.map(self.owners)

    def close(self) -> None:
        self.owners = {}


def per_partition_owner_lookup(spark: SparkSession, tables_dir: str,
                               lookup_path: str | None = None, max_bytes: int = MAX_SHIPPED_BYTES) -> DataFrame:
    """The owner enrichment with one lookup resource per data partition.

    The resolved owner table is written to a shared folder first; each
    partition opens it once, maps its batches, and closes it at the end, also
    on failure. The lookup key is computed in Spark so its case mapping is
    the same as the join's. A table above ``max_bytes`` is an error.
    """
    rows, owners = _inputs(spark, tables_dir)
    path = lookup_path or shared_dir(spark, "owner-lookup")
    resolve_owners(owners).write.mode("overwrite").parquet(path)
    require_small(spark.read.parquet(path), max_bytes)
    names = ship_files(spark, path, "parquet")
    keyed = rows.withColumn("_key", domain_key("domain"))

    def enrich(resource: OwnerLookup, pdf: pd.DataFrame) -> pd.DataFrame:
        out = pdf[LOG_ROW].copy()
        out["user_id"] = resource.lookup(pdf["_key"])
        return out

    schema = "topic_partition int, log_offset bigint, event_ts timestamp, domain string, " \
             "traffic bigint, user_id string"
    return map_partitions_with(keyed, lambda: OwnerLookup(names), enrich, schema)


def unregistered_domain_lines(spark: SparkSession, tables_dir: str,
                              side_dir: str | None = None, max_bytes: int = MAX_SHIPPED_BYTES) -> DataFrame:
    """Valid records whose exact domain text is not listed in the registered
    domain file, which is written first and shipped to every task. A list
    above ``max_bytes`` is an error."""
    rows, owners = _inputs(spark, tables_dir)
    listed = owners.where(F.col("domain").isNotNull())
    require_small(listed.select("domain"), max_bytes)
    folder = side_dir or shared_dir(spark, "registered-domains")
    names = ship_side_file(listed, "domain", folder)
    return filter_by_side_file(rows.select(*LOG_ROW), "domain", names, keep_listed=False)
