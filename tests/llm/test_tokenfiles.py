import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from edgetally.llm import tokenfiles as tf


@pytest.fixture(scope="module")
def reference():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tf.TOKENIZER))


ODD = [None, "", " ", "\n \t", "Hello  World's\x1cend", "a<|endoftext|>b <|ENDOFTEXT|>", "é ́x ΑΣ İ",
       "aaaa " * 5000, " x y​z", "it 's don't 12345 ___ ?!", "x" * 3000, "日本語 テキスト",
       "Word word, WORD. word.,! word's 'word' (word) word% Ünïcode-ÜNÏCODE; e\u0301t\u00e9, \u212b \u212a \u01c5 \u01c5. a\u00f7b x,\u0301"]


def test_round_trip_equals_the_tokenizer(spark, documents, reference, tmp_folder):
    texts = ODD + ODD[4:8] + [f"word{i % 50} and another{i % 7}." * 20 for i in range(300)]
    docs = documents(texts, first_id=-5).withColumnRenamed("lang", "part").orderBy(F.rand(1))
    tf.write_token_files(docs, f"{tmp_folder}/tokens")
    start = 0
    for i, r in enumerate(tf.read_token_files(spark, f"{tmp_folder}/tokens").orderBy("doc_id").collect()):
        ids = reference.encode(texts[i] or "", add_special_tokens=False).ids + [1]
        assert (r.doc_id, r.start, r.n_tokens, r.ids) == (i - 5, start, len(ids), ids)
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert start == sum(r.n_ids for r in spark.read.parquet(f"{tmp_folder}/tokens").collect())


def test_forgotten_words_are_encoded_again(reference):
    words = tf.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], tf.TOKENIZER), limit=20)
    for i in range(12):
        texts = ODD + [f"Common, {chr(97 + i)}{chr(97 + j)}x-é{'q' * j}! {i * j}" for j in range(9)]
        got = words.encode(pa.array(texts, pa.string()))
        assert [x.tolist() for x in got] == [reference.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert len(words.hashes) < 20 + 100


def test_pieces_stay_whole_if_case_matters():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    words = tf.WordEncoder(path)
    assert not words.by_runs
    got = words.encode(pa.array(["Word", "word", ""]))
    assert [x.tolist() for x in got] == [Tokenizer.from_file(path).encode(t).ids for t in ["Word", "word", ""]]


def test_repeated_and_missing_ids(spark, documents, reference, tmp_folder):
    docs = documents(["b c", "a", None, "d", "a"]).selectExpr("nullif(doc_id div 3, 0) doc_id", "text")
    runs = []
    for i in range(2):
        tf.write_token_files(docs.repartition(3 + i), f"{tmp_folder}/ties{i}")
        runs.append([tuple(r) for r in tf.read_token_files(spark, f"{tmp_folder}/ties{i}").orderBy("start").collect()])
    assert runs[0] == runs[1] and [r[0] for r in runs[0]] == [None, None, None, 1, 1]
    assert sorted(r[4][:-1] for r in runs[0]) == sorted(
        reference.encode(t, add_special_tokens=False).ids for t in ["b c", "a", "", "d", "a"])


def test_real_texts_and_empty_table(spark, documents, reference, tables, tmp_folder):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    tf.write_token_files(docs, f"{tmp_folder}/tokens")
    got = {r.doc_id: r.ids for r in tf.read_token_files(spark, f"{tmp_folder}/tokens").collect()}
    rows = docs.select("doc_id", "text").collect()
    encoded = reference.encode_batch([r.text or "" for r in rows], add_special_tokens=False)
    assert got == {r.doc_id: e.ids + [1] for r, e in zip(rows, encoded)}
    tf.write_token_files(documents([]), f"{tmp_folder}/none")
    assert tf.read_token_files(spark, f"{tmp_folder}/none").count() == 0


@pytest.mark.parametrize("base", [10, 70000])
def test_grammar_shrinks_and_reads_any_range(base):
    rng = np.random.default_rng(4)
    ids = np.concatenate([np.tile([3, 3, 3, 4], 50), rng.integers(0, 4, 3000), np.full(400, base - 1)])
    symbols, rules, lengths = tf.compress(ids, base)
    assert len(symbols) < len(ids) / 2 and len(rules) == len(lengths)
    block = tf.Block({"base": base, "width": 4, "symbols": symbols.astype("<u4").tobytes(),
                      "rules": rules.astype("<u4").tobytes(), "rule_lengths": lengths.astype("<u4").tobytes()})
    for start, stop in [(0, len(ids)), (17, 18), (5, 5), (199, 2500), (len(ids) - 1, len(ids))]:
        assert list(block.ids(start, stop)) == list(ids[start:stop])
