"""Traffic aggregates over valid log rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgetally.functions import day_label, hour_label, minute_label, minute_start, whole_sum
from edgetally.operators.accesslog import annotate


def traffic_per_minute(rows: DataFrame, key: str = "domain") -> DataFrame:
    """Sum of traffic per 60-second event-time window and ``key``.

    Groups on the window start (a timestamp) and formats the label after the
    aggregate, so the shuffle hashes 8-byte values and formats each group once.
    Partial aggregation runs before the exchange, so a hot key costs one row
    per map task. A sum that passes 64 bits is null.
    """
    return (rows.groupBy(minute_start("event_ts").alias("_minute"), key)
            .agg(whole_sum("traffic").alias("traffic"))
            .select(minute_label("_minute").alias("time"), key, "traffic"))


def error_rate_per_minute(lines: DataFrame) -> DataFrame:
    """Counts of M and E lines and the error share per minute and domain.

    A line counts with at least 7 fields, a real time other than the epoch and
    a level of M or E in either case; traffic is not examined.
    """
    parsed = annotate(lines.select("value"))
    counted = parsed.where(
        F.col("has_fields") & F.col("event_ts").isNotNull()
        & (F.unix_micros("event_ts") != 0) & F.col("level").isin("M", "m", "E", "e")
    )
    is_m = F.col("level").isin("M", "m")
    agg = (counted.groupBy(minute_start("event_ts").alias("_minute"), "domain")
           .agg(F.count_if(is_m).alias("m_lines"), F.count_if(~is_m).alias("e_lines")))
    return agg.select(
        minute_label("_minute").alias("time"), "domain", "m_lines", "e_lines",
        (F.col("e_lines") / (F.col("m_lines") + F.col("e_lines"))).alias("error_share"),
    )


def hourly_daily_rollup(rows: DataFrame) -> DataFrame:
    """Traffic per (hour, domain), per (day, domain) and per day overall.

    The rows are aggregated once to (hour, domain); the day levels roll up
    from that small result, so the log is read and shuffled once.
    """
    hourly = (rows.groupBy(F.date_trunc("hour", "event_ts").alias("_hour"), "domain")
              .agg(whole_sum("traffic").alias("traffic")))
    hours = hourly.select(F.lit("hour").alias("level"), hour_label("_hour").alias("period"),
                          "domain", "traffic")
    by_day = hourly.withColumn("_day", F.date_trunc("day", "_hour"))
    days = (by_day.groupBy("_day", "domain").agg(whole_sum("traffic").alias("traffic"))
            .select(F.lit("day").alias("level"), day_label("_day").alias("period"),
                    "domain", "traffic"))
    totals = (by_day.groupBy("_day").agg(whole_sum("traffic").alias("traffic"))
              .select(F.lit("day").alias("level"), day_label("_day").alias("period"),
                      F.lit(None).cast("string").alias("domain"), "traffic"))
    return hours.unionByName(days).unionByName(totals)


def distinct_ips_per_hour(rows: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct client addresses per (hour, domain).

    Uses HLL sketches (``hll_sketch_agg``): small groups stay in the exact
    list/set modes and large ones cost at most 2^lg_config_k registers, with a
    relative standard error near 1.04 / sqrt(2^lg_config_k) (0.8% at 14).
    Sketches merge across partitions, so the aggregate is partial-then-final.
    """
    return (rows.groupBy(F.date_trunc("hour", "event_ts").alias("_hour"), "domain")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("ip", lg_config_k)).alias("distinct_ips"))
            .select(hour_label("_hour").alias("hour"), "domain", "distinct_ips"))


def traffic_quantiles_per_hour(rows: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 95th percentile of per-record traffic per
    (hour, domain). Rank error is at most N / ``accuracy``; results are always
    values that occur in the group."""
    q = F.percentile_approx("traffic", [0.5, 0.95], accuracy)
    return (rows.groupBy(F.date_trunc("hour", "event_ts").alias("_hour"), "domain")
            .agg(q.alias("_q"))
            .select(hour_label("_hour").alias("hour"), "domain",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")))


def traffic_surges(minutes: DataFrame, look_back: int = 60, least: int = 10, factor: int = 3) -> DataFrame:
    """Minutes in which a domain served more than ``factor`` times its mean of the time before.

    ``minutes`` has time, domain and traffic of every minute with records. The mean covers the
    ``look_back`` minutes before, without those that have no row; there must be ``least``.
    Returns time, domain, traffic, baseline (that mean) and earlier_minutes.

    Each domain is worked on in days; the last minutes of a day are copied to the next as its
    past. So no task sorts a domain's whole history.
    """
    day = 24 * 60
    minute = F.floor(F.unix_timestamp(F.to_timestamp("time", "yyyy-MM-dd HH:mm")) / 60)
    rows = minutes.where("traffic is not null").withColumn("_minute", minute)
    own = F.floor(F.col("_minute") / day)
    days = F.explode(F.array_distinct(F.array(own, F.floor((F.col("_minute") + look_back) / day))))
    past = Window.partitionBy("domain", "_day").orderBy("_minute").rangeBetween(-look_back, -1)
    exact = F.col("traffic").cast("decimal(20,0)")
    seen = (rows.withColumn("_day", days).withColumn("earlier_minutes", F.count(F.lit(1)).over(past))
            .withColumn("_sum", F.sum(exact).over(past)).where(F.col("_day") == own))
    surge = (F.col("earlier_minutes") >= least) & (F.col("_sum") > 0) & (
        exact * F.col("earlier_minutes") > F.col("_sum") * factor)
    return seen.where(surge).select("time", "domain", "traffic",
                                    (F.col("_sum").cast("double") / F.col("earlier_minutes")).alias("baseline"),
                                    "earlier_minutes")
