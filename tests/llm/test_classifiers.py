import os
import subprocess
import sys
import zlib

import pytest
from pyspark.sql import functions as F

from edgetally.llm import quality, toxicity
from edgetally.llm.labelling import fold, labelled_sample


@pytest.mark.parametrize("score, label, folds, out, least", [
    (quality.document_quality, "quality", 3, 1, 0.93),
    (toxicity.document_toxicity, "toxic", 5, 0, 0.92)])
def test_held_out_accuracy(spark, data_root, score, label, folds, out, least):
    tables = os.path.join(data_root, "sf0.1")
    labels = {r.doc_id: r[label] for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    rows = score(spark, tables).collect()
    assert len(rows) == 10000
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == out) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    judged = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    assert sum(p == y for p, y in judged) / len(judged) >= least
    common = max(sum(y for _, y in judged), sum(1 - y for _, y in judged)) / len(judged)
    assert sum(p == y for p, y in judged) / len(judged) > common + 0.02


@pytest.mark.parametrize("score", [quality.score_quality, toxicity.score_toxicity])
def test_odd_rows(spark, documents, score):
    # Made-up texts: ten plain ones and ten with a telling word.
    texts = ["plain words here"] * 10 + ["plain scum here"] * 10 + [None, "", " ", "é" * 9000, "plain words here"]
    docs = documents(texts).withColumnRenamed("lang", "score")
    labels = spark.createDataFrame([(i, int(i < 10), int(i >= 10)) for i in range(20)]
                                   + [(1, None, None), (99, 1, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = {r.doc_id: r for r in score(docs, labels).collect()}
    assert len(rows) == 25 and all(0 <= r.score <= 1 for r in rows.values())
    assert rows[20].score == rows[21].score and rows[0].score == rows[24].score
    none = labels.limit(0)
    assert len({r.score for r in score(docs, none).collect()}) == 1
    assert score(documents([]), labels).count() == 0


def test_sample_is_bounded_and_leaves_out_the_held_out_fold(spark, documents):
    docs = documents([f"text {i}" for i in range(200)] + [None])
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("quality"))
    learns = fold(3) != 1
    sample = labelled_sample(docs, labels, "quality", learns, rows=20)
    assert sorted(sample.labels) == [0] * 20 + [1] * 20
    assert all(zlib.crc32(t.split()[1].encode()) % 3 != 1 for t in sample.texts)
    assert sum(len(t) for t in labelled_sample(docs, labels, "quality", learns, size=100).texts) <= 100


def test_a_long_text_costs_no_other_text_its_place(spark, documents):
    labels = documents(["x"] * 40).select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    first = labels.orderBy(F.xxhash64("doc_id")).first().doc_id
    docs = documents(["long " * 1000 if i == first else f"text {i}" for i in range(40)])
    assert len(labelled_sample(docs, labels, "quality", F.lit(True), size=4000).texts) == 39
    assert len(labelled_sample(docs, labels, "quality", F.lit(True), size=6000).texts) == 40


def test_low_quality_documents_are_dropped(spark, tables):
    docs, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    kept = quality.keep_good(docs, labels)
    scored = quality.score_quality(docs, labels).where("predicted = 1")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in scored.collect()}


TRAINING = """
import random
from edgetally.llm import quality
from edgetally.llm.labelling import Sample

def memory():
    with open("/proc/self/statm") as f:
        return int(f.read().split()[1]) * 4096

# Made-up texts of random letters, 3 kB each.
rng = random.Random(1)
texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=3000)) for _ in range(2000)]
quality.train(Sample(texts[:5], [0, 1, 0, 1, 0], 0.5), epochs=1)
before = memory()
quality.train(Sample(texts, [i % 2 for i in range(2000)], 0.5), epochs=1)
print(memory() - before)
"""


def test_training_gives_its_memory_back():
    left = subprocess.run([sys.executable, "-c", TRAINING], capture_output=True, text=True, check=True,
                          env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}).stdout
    assert int(left) < 64 << 20
