"""Streaming jobs: the flagship, topic copies, merges, joins and windows."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edgetally.functions import minute_label, whole_sum
from edgetally.operators.accesslog import log_rejects, valid_log_rows
from edgetally.operators.owners import NO_OWNER, domain_key, resolve_owners
from edgetally.operators.joins import require_small
from edgetally.operators.students import latest_students, parse_students
from edgetally.operators.traffic import traffic_per_minute
from edgetally.operators.windowfunctions import WindowFunction, apply_to_stream
from edgetally.sources.documents import DocumentIndex, to_documents
from edgetally.sources.relational import append_table
from edgetally.sources.upserts import BatchLogTable

# Default triggers of the jobs.
CHECKPOINT_EVERY = "4 seconds"
FILE_ROLL_EVERY = "2 seconds"


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"processingTime": CHECKPOINT_EVERY}))


def _start(writer, spark, partitions: int | None) -> StreamingQuery:
    """Start a stream with ``partitions`` shuffle and state partitions.

    A stream copies the session settings when it starts and keeps its state
    partitioning in the checkpoint, so the setting applies to this stream
    only and survives restarts; batch jobs keep the session's own value.
    """
    if not partitions:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, before)


def windowed_domain_traffic(records: DataFrame, key: Column | None = None,
                            allowed_disorder: str = "10 seconds") -> DataFrame:
    """Valid rows -> 60-second event-time windows per domain (or ``key``),
    with a watermark of ``allowed_disorder``. Only valid rows advance time."""
    rows = valid_log_rows(records).withWatermark("event_ts", allowed_disorder)
    group = key if key is not None else F.col("domain")
    return (rows.groupBy(F.window("event_ts", "60 seconds"), group)
            .agg(whole_sum("traffic").alias("traffic")))


def start_domain_traffic_stream(records: DataFrame, index_path: str, rejects_path: str,
                                checkpoint: str, trigger: dict | None = None,
                                compact_every: int = 100,
                                partitions: int | None = None) -> list[StreamingQuery]:
    """Flagship stream: per-minute domain traffic upserted into a document
    index once each window closes, and malformed lines appended to a rejects
    folder. Two queries over the same source, each with its own checkpoint.
    Every ``compact_every`` batches the index folds its batches into a
    snapshot, so reads stay proportional to recent batches.
    """
    index = DocumentIndex(records.sparkSession, index_path)
    windows = windowed_domain_traffic(records).select(
        minute_label("window.start").alias("time"), "domain", "traffic")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        index.upsert(to_documents(batch, ["time", "domain"], ["time", "domain", "traffic"]), batch_id)
        if compact_every and batch_id % compact_every == compact_every - 1:
            index.compact()

    spark = records.sparkSession
    traffic = _start(_trigger(windows.writeStream.outputMode("append").foreachBatch(upsert)
                              .option("checkpointLocation", f"{checkpoint}/traffic"), trigger),
                     spark, partitions)
    rejects = _start(_trigger(log_rejects(records).writeStream.format("parquet")
                              .option("path", rejects_path)
                              .option("checkpointLocation", f"{checkpoint}/rejects"), trigger),
                     spark, partitions)
    return [traffic, rejects]


def _peaks(frame: pd.DataFrame, group: list[str]) -> pd.DataFrame:
    """Of each window: its traffic, its largest response, and when that was served first."""
    rows = frame.rename(columns={"event_ts": "peak_ts"}).assign(peak=frame.get("peak", frame["traffic"]))
    rows = rows.sort_values(["peak", "peak_ts"], ascending=[False, True], kind="stable")
    return rows.groupby(group, sort=False).agg(
        traffic=("traffic", "sum"), peak=("peak", "first"), peak_ts=("peak_ts", "first")).reset_index()


PEAKS = WindowFunction(accumulate=_peaks, merge=_peaks, finish=lambda frame, group: frame,
                       state="traffic bigint, peak bigint, peak_ts bigint",
                       schema="traffic bigint, peak bigint, peak_ts bigint")


def start_peak_stream(records: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None,
                      partitions: int | None = None) -> StreamingQuery:
    """Per domain and closed minute: traffic, the largest single response and when it was first
    served, to tell one huge file from a crowd. A user function sees every row of a window."""
    rows = valid_log_rows(records).select("domain", "event_ts", "traffic")
    minutes = apply_to_stream(rows, "domain", "event_ts", 60, PEAKS)
    return start_file_sink(minutes.select(minute_label("window_start").alias("time"), "domain", "traffic", "peak",
                                          F.timestamp_micros("peak_ts").alias("peak_ts")),
                           out_path, checkpoint, trigger=trigger, partitions=partitions)


def start_owner_traffic_stream(records: DataFrame, owners: DataFrame, out_path: str,
                               checkpoint: str, trigger: dict | None = None,
                               partitions: int | None = None) -> StreamingQuery:
    """Per-owner traffic per event-time minute: each streamed row joins the
    static, broadcast owner table; windows are written once, when closed."""
    rows = valid_log_rows(records).withWatermark("event_ts", "10 seconds")
    resolved = F.broadcast(require_small(resolve_owners(owners)))
    joined = rows.withColumn("domain_key", domain_key("domain")).join(resolved, "domain_key", "left")
    agg = (joined.groupBy(F.window("event_ts", "60 seconds"),
                          F.coalesce("user_id", F.lit(NO_OWNER)).alias("user_id"))
           .agg(whole_sum("traffic").alias("traffic"))
           .select(minute_label("window.start").alias("time"), "user_id", "traffic"))
    return _start(_trigger(agg.writeStream.outputMode("append").format("parquet")
                           .option("path", out_path).option("checkpointLocation", checkpoint),
                           trigger), records.sparkSession, partitions)


def start_topic_copy(records: DataFrame, out_path: str, checkpoint: str,
                     trigger: dict | None = None, partitions: int | None = None) -> StreamingQuery:
    """Write every consumed record's ``topic_partition, log_offset, value``
    to parquet files exactly once (file sink plus checkpoint)."""
    return _start(_trigger(records.select("topic_partition", "log_offset", "value")
                           .writeStream.format("parquet").option("path", out_path)
                           .option("checkpointLocation", checkpoint), trigger),
                  records.sparkSession, partitions)


def start_incremental_merge(records: DataFrame, table_path: str, checkpoint: str,
                            trigger: dict | None = None, compact_every: int = 100,
                            partitions: int | None = None) -> StreamingQuery:
    """Merge each micro-batch's per-minute traffic into a table keyed by
    (time, domain): new keys are inserted, existing keys add the batch's
    traffic.

    Each batch stores only its contribution and a commit marker (O(batch)
    writes); a replayed batch that already committed is skipped, and so are records
    that an earlier stream with another checkpoint has merged. The table
    is the sum over batches, read as the latest compacted snapshot plus the
    batches after it; every ``compact_every`` batches a new snapshot is
    written. Read it with ``traffic_table(spark, table_path).read_sum()``.
    """
    table = traffic_table(records.sparkSession, table_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        records = table.new_records(batch)
        table.commit(traffic_per_minute(valid_log_rows(records)), batch_id, records=records)
        if compact_every and batch_id % compact_every == compact_every - 1:
            table.compact(resolve="sum")

    return _start(_trigger(records.writeStream.foreachBatch(merge)
                           .option("checkpointLocation", checkpoint), trigger),
                  records.sparkSession, partitions)


def traffic_table(spark, table_path: str) -> BatchLogTable:
    """The keyed (time, domain) traffic table of ``start_incremental_merge``."""
    return BatchLogTable(spark, table_path, ["time", "domain"], "time string, domain string, traffic bigint")


def start_student_append(lines: DataFrame, table_path: str, rejects_path: str, checkpoint: str,
                         trigger: dict | None = None, jdbc: dict | None = None,
                         partitions: int | None = None) -> StreamingQuery:
    """Parse ``id,name,age`` lines and append accepted records to the
    student table; unparseable lines go to the quarantine table. Appends are
    at least once: a replayed batch appends again."""
    from edgetally.sources.relational import append_jdbc

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_students(batch).cache()
        try:
            accepted = parsed.where(F.col("reject_reason").isNull()).select("id", "name", "age")
            if jdbc:
                append_jdbc(accepted, jdbc["url"], jdbc.get("table", "student"), jdbc.get("properties"))
            else:
                append_table(accepted, table_path)
            append_table(parsed.where(F.col("reject_reason").isNotNull())
                         .select("line_id", "value", F.col("reject_reason").alias("reason")),
                         rejects_path)
        finally:
            parsed.unpersist()

    return _start(_trigger(lines.writeStream.foreachBatch(write)
                           .option("checkpointLocation", checkpoint), trigger),
                  lines.sparkSession, partitions)


def start_student_upsert(lines: DataFrame, table_path: str, checkpoint: str,
                         trigger: dict | None = None, compact_every: int = 100,
                         partitions: int | None = None) -> StreamingQuery:
    """Keep one row per student id, the line with the largest ``line_id``
    winning; default records of short lines are not merged.

    Each batch stores its latest record per id (O(batch) writes); readers
    resolve the largest ``line_id`` per id, so replays and reruns leave the
    same table. Read it with ``student_table(spark, table_path).read("line_id")``.
    """
    table = student_table(lines.sparkSession, table_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_students(batch)
        records = parsed.where(F.col("reject_reason").isNull() & ~F.col("short"))
        table.commit(latest_students(records), batch_id)
        if compact_every and batch_id % compact_every == compact_every - 1:
            table.compact(order="line_id")

    return _start(_trigger(lines.writeStream.foreachBatch(merge)
                           .option("checkpointLocation", checkpoint), trigger),
                  lines.sparkSession, partitions)


def student_table(spark, table_path: str) -> BatchLogTable:
    """The student table keyed by id of ``start_student_upsert``."""
    return BatchLogTable(spark, table_path, ["id"], "id int, name string, age int, line_id bigint")


def start_file_sink(df: DataFrame, out_path: str, checkpoint: str, fmt: str = "parquet",
                    trigger: dict | None = None, partition_by: list[str] | None = None,
                    partitions: int | None = None) -> StreamingQuery:
    """Append a stream to files exactly once."""
    writer = df.writeStream.format(fmt).option("path", out_path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _start(_trigger(writer, trigger), df.sparkSession, partitions)


def start_topic_publish(lines: DataFrame, topic: str, checkpoint: str,
                        bootstrap_servers: str | None = None, folder: str | None = None,
                        trigger: dict | None = None, partitions: int | None = None) -> StreamingQuery:
    """Publish each line as an unkeyed UTF-8 record. At least once: a
    replayed batch may publish again."""
    if bootstrap_servers:
        out = lines.select(F.col("value").cast("binary").alias("value"))
        writer = (out.writeStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("topic", topic).option("checkpointLocation", checkpoint))
        return _start(_trigger(writer, trigger), lines.sparkSession, partitions)
    records = lines.select(F.lit(None).cast("binary").alias("key"),
                           F.encode("value", "UTF-8").alias("value"),
                           F.lit(topic).alias("topic"),
                           F.spark_partition_id().alias("partition"),
                           F.lit(None).cast("bigint").alias("offset"),
                           F.current_timestamp().alias("timestamp"),
                           F.lit(0).alias("timestampType"))
    return start_file_sink(records, folder, checkpoint, trigger=trigger, partitions=partitions)


def minute_bucket(ts: Column | str) -> Column:
    """Folder name of a wall-clock minute: ``yyyy-MM-dd -- HHmm``."""
    return F.date_format(F.col(ts) if isinstance(ts, str) else ts, "yyyy-MM-dd -- HHmm")


def start_minute_buckets(lines: DataFrame, ts: str, out_path: str, checkpoint: str,
                         trigger: dict | None = None, partitions: int | None = None) -> StreamingQuery:
    """Write lines as text into one folder per minute of ``ts``, rolling
    files at every trigger (2 seconds by default), exactly once."""
    out = lines.select(F.col("line").alias("value"), minute_bucket(ts).alias("bucket"))
    return start_file_sink(out, out_path, checkpoint, fmt="text",
                           trigger=trigger or {"processingTime": FILE_ROLL_EVERY},
                           partition_by=["bucket"], partitions=partitions)


def start_window_upserts(agg: DataFrame, key: list[str], table_path: str, checkpoint: str,
                         trigger: dict | None = None, compact_every: int = 100,
                         partitions: int | None = None) -> StreamingQuery:
    """Write a windowed aggregate in update mode into a keyed table.

    Every micro-batch emits the new value of the windows it touched; the
    table keeps, per key, the value of the latest batch. Watermarks evict
    closed windows from state, and windows still open at the end of the
    input are present too, unlike append mode. Every ``compact_every``
    batches the table folds its batches into a snapshot.
    """
    cols = agg.columns
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in agg.schema.fields)
    table = BatchLogTable(agg.sparkSession, table_path, key, schema)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.write(batch.select(*cols), batch_id)
        if compact_every and batch_id % compact_every == compact_every - 1:
            table.compact()

    return _start(_trigger(agg.writeStream.outputMode("update").foreachBatch(upsert)
                           .option("checkpointLocation", checkpoint), trigger),
                  agg.sparkSession, partitions)


def read_window_table(spark, table_path: str, key: list[str], schema: str) -> DataFrame:
    return BatchLogTable(spark, table_path, key, schema).read()
