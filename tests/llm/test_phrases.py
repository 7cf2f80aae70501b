import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from edgetally.llm import phrases


def brute_force(docs, least, absorbed, top):
    f, n = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", low):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, 5):
                f[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in f.items():
        many = {p: a for p, a in counts.items() if 2 <= len(p) and a >= least}
        covered = {q[i:j] for q, b in many.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                   if j - i < len(q) and 100 * b >= absorbed * counts[q[i:j]]}
        rows = []
        for p, a in many.items():
            score, k = min((2000000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
            if p not in covered:
                rows.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("shards", [1, 3])
def test_matches_brute_force(spark, shards):
    rng = random.Random(5)
    words = ["a", "b", "c", "É", "d-e", "Ab", "\x00", "x" * 300]
    docs = []
    for i in range(150):
        text = "".join(rng.choice(words[:rng.randint(2, 8)]) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"])
                       for _ in range(rng.randrange(60)))
        docs.append((i // 2, [None, "en", "en", "de", ""][i % 5], text + "new york city hall " * (i % 4)))
    docs += [(200, "en", None), (201, "en", ""), (202, "one", "w w w w w w w w"), docs[3], docs[3]]
    frame = spark.createDataFrame(docs, "doc_id long, lang string, text string").withColumn("n", F.lit(1)).withColumn(
        "phrase", F.lit("x")).withColumn("shard", F.lit(7))
    for least, top in [(5, 10), (12, 2000)]:
        got = rows(phrases.collocations(frame, least, 80, top, shards))
        assert got == brute_force([d[1:] for d in docs], least, 80, top)


def test_very_long_text_is_cut_between_phrases(spark, monkeypatch):
    text = "of the best kind, " * 50000
    frame = spark.createDataFrame([(1, "en", text)], "doc_id long, lang string, text string")
    monkeypatch.setattr(phrases, "SLICE_BYTES", 1000)
    parts = list(phrases._windows(frame.toArrow().to_batches()[0]))
    assert len(parts) > 400 and b"".join(p.tobytes() for p, _ in parts).decode() == text
    assert all(p.tobytes().endswith((b",", b" ")) for p, _ in parts)


def test_without_phrases(spark, documents):
    assert rows(phrases.collocations(documents([]))) == []
    assert rows(phrases.collocations(documents(["a b", None]))) == []


def test_large_counts_stay_exact(spark):
    big = 9_000_000_000_000_000_000
    counts = spark.createDataFrame([("en", "a", 1, big), ("en", "b", 1, big), ("en", "a b", 2, big - 1)],
                                   "lang string, phrase string, words int, n long")
    assert rows(phrases.score_phrases(counts, 80, 5)) == [("en", 1, "a b", big - 1, big, big, 999999)]
