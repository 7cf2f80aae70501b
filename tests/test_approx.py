"""Approximate aggregates against exact answers computed by Spark."""

import math

from pyspark.sql import functions as F

from edgetally.functions import hour_label
from edgetally.operators.accesslog import valid_log_rows
from edgetally.operators.traffic import distinct_ips_per_hour, traffic_quantiles_per_hour
from edgetally.sources.tables import read_table


def test_distinct_ips_within_bound(spark, tables):
    rows = valid_log_rows(read_table(spark, tables, "access_lines"), extra=["ip"])
    exact = (rows.groupBy(hour_label("event_ts").alias("hour"), "domain")
             .agg(F.countDistinct("ip").alias("exact")))
    joined = distinct_ips_per_hour(rows).join(exact, ["hour", "domain"], "full").collect()
    assert joined
    for r in joined:
        assert abs(r["distinct_ips"] - r["exact"]) <= max(0.05 * r["exact"], 1), r


def test_quantiles_are_close_ranks(spark, tables):
    rows = valid_log_rows(read_table(spark, tables, "access_lines"))
    values = (rows.groupBy(hour_label("event_ts").alias("hour"), "domain")
              .agg(F.sort_array(F.collect_list("traffic")).alias("xs")))
    got = traffic_quantiles_per_hour(rows).join(values, ["hour", "domain"]).collect()
    assert got
    for r in got:
        xs, n = r["xs"], len(r["xs"])
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            k = max(math.ceil(q * n), 1)
            ranks = [j + 1 for j, x in enumerate(xs) if x == v]
            assert ranks and min(abs(j - k) for j in ranks) <= 0.01 * n + 1, (r["hour"], r["domain"], q)
