import random
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest

from edgetally.llm import mixingmodel, scoring


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def base_scores(rows):
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in rows}
    count = Counter(t for i, x in rows if not held[i] for t in tokens(x))
    n, v = sum(count.values()), len(count)
    return {i: (held[i], len(tokens(x)), sum(count[t] > 0 for t in tokens(x)), n,
                sum(log10((count[t] + 1) / (n + v + 1)) for t in tokens(x))) for i, x in rows}


def test_base_counts_and_model_beat_it(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    rows = scoring.score_documents(docs).collect()
    expected = base_scores([tuple(r) for r in docs.select("doc_id", "text").collect()])
    assert len(rows) == len(expected)
    for r in rows:
        assert tuple(r)[1:5] == expected[r.doc_id][:4]
        assert r.base_score == pytest.approx(expected[r.doc_id][4], rel=1e-9)


def test_model_beats_spelling_alone_on_held_out_texts(spark, data_root):
    rows = scoring.document_scores(spark, f"{data_root}/sf0.1").where("held_out").collect()
    bits = -sum(r.score for r in rows) / log10(2)
    assert bits / sum(-r.score / log10(2) / r.bits_per_byte for r in rows) < 2.2
    assert sum(r.score for r in rows) > sum(r.base_score for r in rows)


def test_long_tokens_cost_all_their_symbols(spark, documents):
    rng = random.Random(3)
    # A made-up token without spaces, in a text that is held out.
    long = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz0123456789") for _ in range(4000))
    held = next(i for i in range(40) if zlib.crc32(str(i).encode()) % 7 == 2)
    docs = documents([long if i == held else "the cat sat on the mat" for i in range(40)])
    model = scoring.train(docs, scoring.fold(7) != 2)
    stream = mixingmodel.Stream(pa.array([long]))
    spelled = model.log10(stream.keys[stream.scored])[:-1].sum()
    score = {r.doc_id: r.score for r in scoring.score_documents(docs).collect()}[held]
    assert spelled < -1000 and score == pytest.approx(spelled, abs=10)


def test_weights_are_learned_from_every_text(spark, documents):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(300)]
    # Made-up texts: many short ones, and one of 90 kB.
    texts = [" ".join(rng.choices(words, k=20)) for _ in range(400)] + [" ".join(rng.choices(words, k=15000)), None]
    docs = documents(texts).repartition(3)
    model = scoring.train(docs, scoring.fold(7) != 2)
    learned = [x or "" for i, x in enumerate(texts) if zlib.crc32(str(i).encode()) % 7 != 2]
    assert max(map(len, learned)) > 80000
    start = mixingmodel.Model(np.zeros((len(mixingmodel.ORDERS), 2 << mixingmodel.SLOT_BITS)))
    # Every bit of every word, of the space after it and of each text's end mark.
    symbols = sum(len(x) + (x != "") + 1 for x in learned)
    assert model.seen.sum() - start.seen.sum() == pytest.approx(8 * symbols)
    assert (model.weights != start.weights).any()


def test_remembered_chances_are_those_of_the_model():
    stream = mixingmodel.Stream(pa.array(["the cat sat on the mat and the cat sat", None, "the hat"]))
    keys = stream.keys[stream.scored]
    model = mixingmodel.Model(mixingmodel.count_bits(keys, np.ones(len(keys))))
    assert model.spell(keys) == pytest.approx(model.log10(keys))
    assert model.spell(keys[::-1]) == pytest.approx(model.log10(keys[::-1]))


def test_probabilities_of_all_symbols_sum_to_one():
    stream = mixingmodel.Stream(pa.array(["the cat sat on the mat", "the hat"]))
    keys = stream.keys[stream.scored]
    counts = mixingmodel.count_bits(keys, np.ones(len(keys)))
    model = mixingmodel.Model(counts)
    model.learn(counts, keys)
    for context in keys[3:9] & ~np.uint64(255):
        assert (10 ** model.log10(context + np.arange(256, dtype=np.uint64))).sum() == pytest.approx(1)
