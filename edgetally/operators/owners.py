"""Domain-owner configuration: resolution, lookups and joins with traffic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgetally.functions import day_label, minute_label, minute_start, whole_sum
from edgetally.operators.joins import outer_join_marked, require_small

NO_OWNER = "-"


def domain_key(domain: Column | str) -> Column:
    """Lookup key of a log domain: Unicode lower case, text otherwise kept."""
    return F.lower(F.col(domain) if isinstance(domain, str) else domain)


def resolve_owners(owners: DataFrame) -> DataFrame:
    """One owner per domain key: ``domain_key, user_id``.

    Rows with a null domain or an empty user_id are ignored. The key is the
    domain trimmed of spaces and lower-cased; among rows of one key the latest
    ``updated_at`` wins, ties to the highest ``config_id``.
    """
    usable = owners.where(F.col("domain").isNotNull() & (F.length("user_id") > 0))
    return (usable.groupBy(F.lower(F.trim("domain")).alias("domain_key"))
            .agg(F.max_by("user_id", F.struct("updated_at", "config_id")).alias("user_id")))


def owner_map(owners: DataFrame) -> DataFrame:
    """``config_id`` and a one-entry map ``{domain: user_id}`` per row with a
    domain, values exactly as stored."""
    return (owners.where(F.col("domain").isNotNull())
            .select("config_id", F.create_map("domain", "user_id").alias("owner")))


def with_owner(rows: DataFrame, owners: DataFrame) -> DataFrame:
    """Add ``user_id`` (null when the domain has no owner) to each row.

    The resolved owner table is broadcast after a check of its size, so the
    log is never shuffled for the lookup.
    """
    resolved = F.broadcast(require_small(resolve_owners(owners)))
    keyed = rows.withColumn("domain_key", domain_key("domain"))
    return keyed.join(resolved, "domain_key", "left").drop("domain_key")


def owner_traffic(rows: DataFrame, owners: DataFrame, period: str = "minute") -> DataFrame:
    """Traffic per (period, owner); ``-`` collects domains with no owner.

    The log is first summed per period and domain, so the join carries one row per domain
    and period rather than one per record. ``period`` is ``minute`` (column
    ``time``) or ``day`` (column ``day``, with a ``lines`` count).
    """
    if period == "minute":
        bucket, label, name = minute_start("event_ts"), minute_label, "time"
    elif period == "day":
        bucket, label, name = F.date_trunc("day", "event_ts"), day_label, "day"
    else:
        raise ValueError(f"unknown period {period!r}")
    resolved = resolve_owners(owners)
    keyed = rows.select(bucket.alias("_bucket"), domain_key("domain").alias("domain_key"), "traffic")
    summed = (keyed.groupBy("_bucket", "domain_key")
              .agg(whole_sum("traffic").alias("traffic"), F.count(F.lit(1)).alias("lines")))
    joined = summed.join(resolved, "domain_key", "left")
    out = (joined.groupBy("_bucket", F.coalesce("user_id", F.lit(NO_OWNER)).alias("user_id"))
           .agg(whole_sum("traffic").alias("traffic"), F.sum("lines").alias("lines")))
    cols = [label("_bucket").alias(name), "user_id", "traffic"]
    if period == "day":
        cols.append("lines")
    return out.select(*cols)


def owner_monthly_invoice(rows: DataFrame, owners: DataFrame) -> DataFrame:
    """Per UTC calendar month and owner: traffic, record count and the number
    of distinct active domain keys; ``-`` collects domains with no owner.

    The log is first summed per (month, domain key) with a map-side partial
    aggregate, so one hot domain costs one row per task, not a hot shuffle
    partition. Those sums hold one row per active domain and month, which
    makes the distinct-domain count a plain row count after the owner join.
    """
    per_domain = (rows.groupBy(F.date_trunc("month", "event_ts").alias("_month"),
                               domain_key("domain").alias("domain_key"))
                  .agg(whole_sum("traffic").alias("traffic"), F.count(F.lit(1)).alias("lines")))
    resolved = resolve_owners(owners)
    joined = per_domain.join(resolved, "domain_key", "left")
    out = (joined.groupBy("_month", F.coalesce("user_id", F.lit(NO_OWNER)).alias("user_id"))
           .agg(whole_sum("traffic").alias("traffic"), F.sum("lines").alias("lines"),
                F.count("domain_key").alias("domains")))
    return out.select(F.date_format("_month", "yyyy-MM").alias("month"), "user_id",
                      "traffic", "lines", "domains")


def contested_domains(rows: DataFrame, owners: DataFrame) -> DataFrame:
    """Domains that several users claim: who is billed now, and the traffic at stake.

    ``claimants`` counts the users; ``tied`` says that another user's claim is as recent as
    the billed one, so that only the row id decided. A domain without traffic has 0. Claims
    are reduced to one row per domain and user first, so no domain's claims are held whole.
    """
    key = F.lower(F.trim("domain")).alias("domain")
    latest = (owners.where(F.col("domain").isNotNull() & (F.length("user_id") > 0))
              .groupBy(key, "user_id").agg(F.max(F.struct("updated_at", "config_id")).alias("last")))
    contested = (latest.groupBy("domain", F.col("last.updated_at").alias("updated_at"))
                 .agg(F.count(F.lit(1)).alias("users"), F.max_by("user_id", "last.config_id").alias("user_id"))
                 .groupBy("domain").agg(F.max(F.struct("updated_at", "users", "user_id")).alias("top"),
                                        F.sum("users").alias("claimants"))
                 .where("claimants > 1"))
    totals = domain_totals(rows.select(domain_key("domain").alias("domain"), "traffic"))
    return contested.join(totals, "domain", "left").select(
        "domain", "top.user_id", "claimants", (F.col("top.users") > 1).alias("tied"),
        F.coalesce("traffic", F.lit(0).cast("bigint")).alias("traffic"))


def silent_spans(heard: DataFrame, owners: DataFrame, first_minute: int, last_minute: int) -> DataFrame:
    """The longest runs of minutes in which a registered domain has no row in the log.

    ``heard`` has the distinct ``domain`` keys and ``minute`` numbers (since 1970) with rows;
    a domain never heard is silent from ``first_minute`` to ``last_minute``. A mark on either
    side of the log turns every run into a gap between neighbours, so the output and the
    work follow the minutes with traffic, not domains times minutes.
    """
    domains = owners.where(F.col("domain").isNotNull()).select(F.lower(F.trim("domain")).alias("domain")).distinct()
    marks = domains.select("domain", F.explode(F.array(
        F.lit(first_minute - 1).cast("bigint"), F.lit(last_minute + 1).cast("bigint"))).alias("minute"))
    points = heard.select("domain", "minute").join(domains, "domain", "left_semi").union(marks)
    before = F.lag("minute").over(Window.partitionBy("domain").orderBy("minute"))
    label = lambda minute: minute_label(F.timestamp_seconds(minute * 60))
    return (points.withColumn("before", before).where("minute - before > 1")
            .select("domain", label(F.col("before") + 1).alias("silent_from"),
                    label(F.col("minute") - 1).alias("silent_to"),
                    (F.col("minute") - F.col("before") - 1).alias("minutes")))


def domain_totals(rows: DataFrame) -> DataFrame:
    """Traffic per exact domain text."""
    return rows.groupBy("domain").agg(whole_sum("traffic").alias("traffic"))


def join_totals_with_owners(totals: DataFrame, owners: DataFrame, how: str) -> DataFrame:
    """Join per-domain totals with owner rows on exact domain text.

    Output ``domain, user_id, config_id, traffic``. For a left-side domain with
    no owner row, ``user_id`` is ``-`` (a matched empty user_id stays empty);
    the domain comes from whichever side is present.
    """
    right = owners.select("domain", "user_id", "config_id")
    j = outer_join_marked(totals, right, "domain", how)
    user = F.when(F.col("_right").isNull(), F.lit(NO_OWNER)).otherwise(F.col("user_id"))
    return j.select(F.coalesce("_lk", "_rk").alias("domain"), user.alias("user_id"),
                    "config_id", "traffic")


def dense_minute_grid(traffic: DataFrame, owners: DataFrame, first_minute, last_minute) -> DataFrame:
    """Every registered domain times every minute from ``first_minute`` to
    ``last_minute``, with that minute's traffic or 0.

    The grid is generated per domain row with ``sequence``/``explode`` (no
    join), then left-joined to the per-minute sums on (minute, domain).
    ``traffic`` has ``_minute`` (timestamp), ``domain`` and ``traffic``.
    """
    domains = owners.where(F.col("domain").isNotNull()).select("domain").distinct()
    minutes = F.sequence(F.lit(first_minute).cast("timestamp"), F.lit(last_minute).cast("timestamp"),
                         F.expr("INTERVAL 1 MINUTE"))
    grid = domains.select("domain", F.explode(minutes).alias("_minute"))
    joined = grid.join(traffic, ["_minute", "domain"], "left")
    return joined.select(minute_label("_minute").alias("time"), "domain",
                         F.coalesce("traffic", F.lit(0).cast("bigint")).alias("traffic"))
