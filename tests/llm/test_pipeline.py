import corpus_pipeline
from edgetally.llm import mixing, tokenfiles


def test_stages_keep_columns_and_order(spark, tables, tmp_folder):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, rows = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, tables).write.parquet(f"{tmp_folder}/{name}")
        docs = spark.read.parquet(f"{tmp_folder}/{name}")
        assert docs.columns == columns
        rows.append(docs.count())
    assert rows[0] > rows[1] > rows[2] > rows[3] == rows[4] > 0.5 * rows[0]
    before = spark.read.parquet(f"{tmp_folder}/decontamination")
    wanted = [r.doc_id for r in mixing.mixing_schedule(before).orderBy("position").collect()]
    blocks = corpus_pipeline.STAGES[-1][1](spark, docs, tables)
    blocks.write.parquet(f"{tmp_folder}/tokens")
    got = tokenfiles.read_token_files(spark, f"{tmp_folder}/tokens", with_ids=False).orderBy("start").collect()
    assert [r.doc_id for r in got] == wanted


def test_run_on_an_empty_table(spark, tables, documents, tmp_folder):
    documents([]).write.parquet(f"{tmp_folder}/documents.parquet")
    for table in ("labels", "benchmark"):
        spark.read.parquet(f"{tables}/{table}.parquet").write.parquet(f"{tmp_folder}/{table}.parquet")
    assert corpus_pipeline.run(spark, tmp_folder).count() == 0
