from pyspark.sql import functions as F
from pyspark.sql.functions import udtf

from edgetally.functions import int32_big_endian
from edgetally.operators.tokens import SplitTokens, flat_tokens
from edgetally.sources.counters import CounterSource


def test_int32_big_endian(spark):
    rows = [(bytes([0, 0, 0, 30]),), (bytes([255, 255, 255, 255]),), (bytes([128, 0, 0, 0]),), (b"30",)]
    df = spark.createDataFrame(rows, "b binary")
    assert [r[0] for r in df.select(int32_big_endian("b")).collect()] == [30, -1, -2147483648, None]


def test_counter_source_batch_and_stream(spark, tmp_folder):
    spark.dataSource.register(CounterSource)
    batch = spark.read.format("counter").option("lanes", 2).option("count", 3).load()
    assert sorted(tuple(r) for r in batch.collect()) == [(0, 1), (0, 2), (0, 3), (1, 1), (1, 2), (1, 3)]
    stream = (spark.readStream.format("counter").option("lanes", 2).option("per_batch", 2)
              .option("count", 6).load())
    q = (stream.where(F.col("n") % 2 == 0).writeStream.format("parquet")
         .option("path", f"{tmp_folder}/out").option("checkpointLocation", f"{tmp_folder}/ck").start())
    q.processAllAvailable()
    q.stop()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{tmp_folder}/out").collect())
    assert got == [(0, 2), (0, 4), (0, 6), (1, 2), (1, 4), (1, 6)]


def test_split_tokens_udtf_equals_builtin(spark):
    spark.udtf.register("split_tokens", udtf(SplitTokens, returnType="position int, token string"))
    lines = spark.createDataFrame([(1, "a,b,,"), (2, ",a"), (3, ",,"), (4, ""), (5, "x, y")], "line_id bigint, line string")
    lines.createOrReplaceTempView("made_up_lines")
    via_sql = spark.sql("SELECT line_id, position, token FROM made_up_lines, LATERAL split_tokens(line)")
    assert sorted(via_sql.collect()) == sorted(flat_tokens(lines).collect())


def test_text_sink_run_twice_leaves_one_copy(spark, tables, tmp_folder):
    from edgetally.plans.text import text_sink
    once = sorted(r.line for r in text_sink(spark, tables, f"{tmp_folder}/once").collect())
    twice = text_sink(spark, tables, f"{tmp_folder}/twice", runs=2)
    assert sorted(r.line for r in twice.collect()) == once
