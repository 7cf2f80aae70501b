"""Physical plan checks: the shapes that keep the jobs cheap at scale."""

from edgetally.plans import logs, owners


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df, mode="formatted"):
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def test_flagship_one_exchange_no_python(spark, tables):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = formatted(logs.domain_traffic_per_minute(spark, tables))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert text.count("Arguments: hashpartitioning") == 1
    assert "Python" not in text and "ArrowEval" not in text
    assert "PartitionFilters: [isnotnull(outcome" in text
    assert "ReadSchema: struct<event_ts:timestamp,domain:string,traffic:bigint>" in text


def test_parse_reads_only_needed_columns(spark, tables):
    from edgetally.operators.accesslog import valid_log_rows
    from edgetally.sources.tables import read_table
    text = formatted(valid_log_rows(read_table(spark, tables, "access_lines")))
    assert "ReadSchema: struct<topic_partition:int,log_offset:bigint,value:string>" in text
    assert text.count("Generate") >= 2 and "Python" not in text


def test_top_n_uses_group_limit(spark, tables):
    text = formatted(logs.busiest_minutes_per_domain(spark, tables))
    assert "WindowGroupLimit" in text


def test_owner_lookup_broadcasts_small_side(spark, tables):
    text = formatted(owners.broadcast_owner_lookup(spark, tables))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_owner_traffic_one_exchange_when_broadcast(spark, tables):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = formatted(owners.owner_traffic_per_minute(spark, tables))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "BroadcastHashJoin" in text
    # The log is summed per minute and domain before it meets the owners.
    assert text.count("Arguments: hashpartitioning(_bucket") == 2


def test_record_copies_are_removed_by_hash(spark, tables):
    text = formatted(logs.access_lines_dedup(spark, tables))
    assert "HashAggregate" in text and "SortAggregate" not in text
