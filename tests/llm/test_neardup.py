import random
from itertools import combinations

import numpy as np
import pytest

from edgetally.llm import neardup
from tests.llm.test_decontamination import words


def shingle_set(text):
    w = words(text)
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))}


def brute_classes(texts, threshold=0.8):
    sets, label = [shingle_set(t) for t in texts], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]) and label[i] != label[j]:
            low, high = sorted((label[i], label[j]))
            label = [low if x == high else x for x in label]
    return dict(enumerate(label))


def test_classes_match_brute_force(spark, documents):
    rng = random.Random(5)
    base = [" ".join(f"w{rng.randrange(400)}" for _ in range(n)) for n in (300, 250, 200, 60, 3)]
    texts = list(base)
    for b in base[:4]:
        for changes in (1, 2, 4, 9) * 3:
            w = b.split()
            for _ in range(changes):
                w[rng.randrange(len(w))] = f"new{rng.randrange(99)}"
            texts.append(" ".join(w))
    texts += [base[0].upper(), base[1] + "!", None, "", "...", "hi", "Hi.", "w " * 4000]
    docs = documents(texts).withColumnRenamed("lang", "class_id")
    assert {r.doc_id: r.class_id for r in neardup.near_duplicates(docs).collect()} == brute_classes(texts)
    kept = neardup.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(brute_classes(texts).values())


def test_repeated_lines_do_not_hide_copies(spark, documents):
    texts = []
    for i in range(8):
        body, line = (" ".join(f"{x}{i}x{k}" for k in range(n)) for x, n in (("w", 300), ("line", 10)))
        texts += [f"{body} {line}", f"{body} " + f"{line} " * 300]
    got = {r.doc_id: r.class_id for r in neardup.near_duplicates(documents(texts)).collect()}
    assert got == brute_classes(texts) == {i: i // 2 * 2 for i in range(16)}


def test_pairs_in_a_crowd_of_half_alike_texts(spark, documents):
    # 176 shingles of one template and 29 of their own: 0.75 alike. Every tenth text has a copy at 0.8.
    template = " ".join(f"t{k}" for k in range(180))
    texts = []
    for i in range(600):
        own = [f"own{i}x{k}" for k in range(29)]
        texts.append(" ".join([template, *own]))
        if i % 10 == 0:
            texts.append(" ".join([template, *own[:7], *(f"new{i}x{k}" for k in range(22))]))
    expected = brute_classes(texts)
    assert sum(i != c for i, c in expected.items()) == 60
    assert {r.doc_id: r.class_id for r in neardup.near_duplicates(documents(texts)).collect()} == expected


def test_chains_join_through_other_members(spark):
    n = 40
    links = spark.createDataFrame([(i, i + 1) for i in range(n)] + [(100, 99), (100, 101)], "a long, b long")
    got = {r.id: r.class_id for r in neardup.connected(links).collect()}
    assert got == {**{i: 0 for i in range(1, n + 1)}, 100: 99, 101: 99}


def test_signatures_estimate_probability_jaccard():
    rng = np.random.default_rng(2)
    e = rng.integers(0, 2 ** 63, 1000, dtype=np.uint64)
    w = rng.uniform(0.5, 3, 1000)
    one = lambda elements, weights: neardup.signatures(elements, weights, np.zeros(len(elements), np.int64), 1, 500)
    same = [np.mean(one(e[:800] + np.uint64(k), w[:800]) == one(e[200:] + np.uint64(k), w[200:])) for k in range(8)]
    x, y = np.where(np.arange(1000) < 800, w, 0), np.where(np.arange(1000) >= 200, w, 0)
    expected = sum(1 / np.maximum(x / x[i], y / y[i]).sum() for i in range(200, 800))
    assert np.mean(same) == pytest.approx(expected, abs=0.03)


def test_odd_ids(spark, documents):
    docs = documents(["a b c"] * 4).selectExpr("if(doc_id = 3, 2, nullif(doc_id, 0)) doc_id", "text")
    got = sorted(((r.doc_id, r.class_id) for r in neardup.near_duplicates(docs).collect()), key=str)
    assert got == [(1, 1), (2, 1), (2, 1), (None, None)]
    assert neardup.near_duplicates(documents([])).count() == 0
