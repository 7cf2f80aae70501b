import hashlib
import random
import re
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from edgetally.llm import decontamination as dc
from edgetally.llm.textbytes import ordered_groups

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, tests, window):
    out = {}
    for doc_id, text in docs:
        w, hit, items = words(text), set(), set()
        for item, t in tests:
            v = words(t)
            n = min(window, len(v))
            for i in range(len(v) - n + 1 if n else 0):
                for j in range(len(w) - n + 1):
                    if w[j:j + n] == v[i:i + n]:
                        hit.update(range(j, j + n))
                        items.add(str(item))
        out[doc_id] = (len(w), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(),
                       bool(hit))
    return out


def test_matches_brute_force(spark, documents):
    rng = random.Random(3)
    vocabulary = ["a", "b", "É", "été", "x9"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(40))) for _ in range(60)]
    texts += [None, "", "...", "A b-É", texts[0], "b " * 3000]
    tests = [(i, " ".join(rng.choices(vocabulary, k=k))) for i, k in enumerate([0, 2, 4, 5, 9, 12])]
    tests += [(10, None), (11, "b b b b b b"), (12, texts[7].upper())]
    frame = spark.createDataFrame(tests, "item_id long, text string")
    docs = documents(texts).withColumnRenamed("lang", "item_id")
    got = {r[0]: tuple(r)[1:6] for r in dc.find_contamination(docs, frame, 4).collect()}
    assert got == brute_force(list(enumerate(texts)), tests, 4)
    clean = {r.doc_id for r in dc.remove_contaminated(docs, frame, 4).collect()}
    assert clean == {k for k, v in got.items() if not v[4]}


def test_longest_match_is_reported(spark, documents):
    tests = spark.createDataFrame([(7, "q r a b c d e f g z")], "item_id long, text string")
    row = dc.find_contamination(documents(["x a b c d e f g y"]), tests, 3).first()
    assert (row.longest_match, row.match_start, row.match_item) == (7, 1, "7")


def test_one_word_repeated_needs_little_memory():
    import tracemalloc

    items = dc.TestItems([1, 2], ["echo " * 110, "echo " * 12 + "end"], 10)
    texts = pa.array(["echo " * 80_000, "x " + "echo " * 12 + "end"])
    tracemalloc.start()
    found = dc.scan_shard(items, texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 400 << 20
    got = list(zip(*(found[c].tolist() for c in ("doc", "item", "word", "length"))))
    assert got == [(0, 0, 0, 110), (0, 1, 0, 12), (1, 0, 1, 12), (1, 1, 1, 13)]
    assert found["hits"].tolist() == [80_000, 13]


def test_matches_joined_in_small_parts(monkeypatch):
    rng = random.Random(8)
    text = lambda n: " ".join(rng.choices("abc", [6, 2, 1], k=n))
    items = dc.TestItems(list(range(6)), [text(n) for n in (2, 3, 8, 20, 30, 30)], 4)
    texts = pa.array([text(60) for _ in range(8)])
    found, whole = [], dc.longest_per_item
    for at_once in (1, 7, 1 << 20):
        monkeypatch.setattr(dc, "longest_per_item", partial(whole, at_once=at_once))
        found.append({k: v.tolist() for k, v in dc.scan_shard(items, texts).items()})
    assert found[0] == found[1] == found[2] and len(found[0]["doc"]) > 20


def test_empty_tables_and_size_limit(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert dc.find_contamination(documents(["a b"]), none).first().contaminated is False
    assert dc.find_contamination(documents([]), none).count() == 0
    with pytest.raises(ValueError):
        dc.load_items(spark.createDataFrame([(1, "word " * 50)], "item_id long, text string"), 10, max_bytes=100)


def test_suffix_array_order():
    rng = np.random.default_rng(1)
    for size, top in [(1, 1), (50, 2), (300, 3), (200, 2 ** 40)]:
        w = rng.integers(1, top + 1, size)
        order, padded = dc.suffix_array(w, 10)
        keys = [tuple(padded[i:i + 10]) for i in order]
        assert keys == sorted(keys) and sorted(order) == list(range(size))


def test_groups_with_clashing_upper_bits():
    keys = np.array([5, 4, 5, 2 ** 63, 4], dtype=np.uint64)
    order, first = ordered_groups(keys)
    assert list(keys[order]) == sorted(keys) and first.sum() == 3
