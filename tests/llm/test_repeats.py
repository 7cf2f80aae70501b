import hashlib
import random

from edgetally.llm import repeats


def brute_force(rows):
    """Per document the kept bytes, from the first place of every 100-byte string."""
    first, out = {}, {}
    data = sorted((i, (t or "").encode()) for i, t in rows)
    for i, b in data:
        for p in range(len(b) - 99):
            first.setdefault(b[p:p + 100], (i, p))
    for i, b in data:
        gone = bytearray(len(b))
        for p in range(len(b) - 99):
            if first[b[p:p + 100]] != (i, p):
                gone[p:p + 100] = b"\1" * 100
        kept = bytes(x for x, g in zip(b, gone) if not g)
        out[i] = (len(b), sum(gone), sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone)),
                  hashlib.sha256(kept).hexdigest(), kept)
    return out


def check(docs, rows, **options):
    got = {r.doc_id: tuple(r)[1:] for r in repeats.remove_repeats(docs, with_text=True, **options).collect()}
    assert got == brute_force(rows)


def test_matches_brute_force(spark, documents):
    rng = random.Random(9)
    text = lambda n: "".join(rng.choice("abcdé \n") for _ in range(n))
    shared = [text(n) for n in (85, 99, 100, 101, 150, 400)]
    texts = [text(rng.randrange(300)) + rng.choice(shared) + text(rng.randrange(200)) + rng.choice(shared)[:-1]
             for _ in range(80)]
    texts += [None, "", "x" * 99, "x" * 100, "x" * 101, "ab" * 900, "ab" * 500, shared[5], shared[5], shared[4] * 3,
              text(5000), "y" * 3000]
    docs = documents(texts, first_id=-20).withColumnRenamed("lang", "id").repartition(5)
    check(docs, list(enumerate(texts, -20)))
    check(docs, list(enumerate(texts, -20)), bits=12)
    check(docs, list(enumerate(texts, -20)), hot=1)


def test_header_shared_by_a_third_of_the_documents(spark, documents):
    rng = random.Random(4)
    text = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    header = text(130)
    texts = [(header if i % 3 == 0 else "") + text(rng.randrange(60, 200)) for i in range(3000)]
    check(documents(texts).repartition(6), list(enumerate(texts)), hot=50)


def test_repeated_and_null_ids(spark, documents):
    long = "a passage that is long enough to be found again because it holds more than a hundred bytes of its own text"
    docs = documents([long, long, long]).selectExpr("if(doc_id = 2, 1, nullif(doc_id, 0)) doc_id", "text")
    got = sorted((str(r.doc_id), r.n_removed) for r in repeats.remove_repeats(docs).collect())
    assert got == [("1", len(long)), ("1", len(long)), ("None", 0)]
    other = "something else that has no passage in common with it, and is long enough to be looked at, as it has to be"
    apart = documents([long + long, other, long + other]).selectExpr("1L doc_id", "text")
    for hot in (1, 1000):
        got = sorted((r.n_bytes, r.n_removed) for r in repeats.remove_repeats(apart, hot=hot).collect())
        assert got == sorted([(2 * len(long), len(long)), (len(other), 0), (len(long + other), 0)])
    twice = documents([long, long]).selectExpr("1L doc_id", "text")
    assert [r.n_removed for r in repeats.remove_repeats(twice).collect()] == [0, 0]
    assert repeats.remove_repeats(documents([])).count() == 0


def test_real_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    check(docs, [tuple(r) for r in docs.select("doc_id", "text").collect()])
