import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from edgetally.llm import manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], text]
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def climb(nodes):
    """Root of a list of nodes, and for each node its siblings' digests, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            run = nodes[k // 8 * 8:k // 8 * 8 + 8]
            paths[i].append((run[:k % 8], run[k % 8 + 1:]))
        nodes = [h(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        at = [k // 8 for k in at]
    return nodes[0], paths


def brute_force(rows, found):
    langs = sorted({r["lang"] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {x: sorted((r for r in rows if r["lang"] == x), key=lambda r: (r["doc_id"], leaf(r, r["text"])))
             for x in langs}
    subs = {x: climb([leaf(r, r["text"]) for r in trees[x]]) for x in langs}
    root, tops = climb([subs[x][0] for x in langs])
    out = []
    for x, top in zip(langs, tops):
        for r, path in zip(trees[x], subs[x][1]):
            node = leaf(r, found(r))
            for left, right in path + top:
                node = h(*left, node, *right)
            proof = h(*[s for left, right in path + top for s in left + right])
            out.append((r["doc_id"], leaf(r, r["text"]), subs[x][0], root, proof, node, node == root))
    return sorted(out)


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, place int"


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, None: 1}, {"en": 9, "": 1, None: 3, "é": 64, "z": 65},
                                   {"en": 513, "fr": 1100, **{f"x{i}": 1 for i in range(9)}}])
def test_matches_plain_trees(spark, sizes):
    rows, n = [], 0
    for lang, size in sizes.items():
        for i in range(size):
            text = [None, "", f"Text É {n}", "same", "lower"][n % 5]
            rows.append((n * 7 % 4096, text, lang, None if n % 3 else "s:1", n if n % 4 else None, "x", n))
            n += 1
    docs = spark.createDataFrame(rows + rows[:1], SCHEMA)
    low = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})

    def found(r):
        odd = zlib.crc32(str(r["doc_id"]).encode()) % 3 == 0
        return r["text"].translate(low) if odd and r["text"] is not None else r["text"]

    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, F.translate(
        "text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).otherwise(F.col("text"))
    got = sorted(tuple(r) for r in manifest.prove_documents(docs, changed).collect())
    assert got == brute_force([r.asDict() for r in docs.collect()], found)


def test_witness_proves_one_document(spark, documents):
    rows = manifest.prove_documents(documents([f"text {i}" for i in range(20)]), with_witness=True).collect()
    assert all(r.verified and manifest.fold_up(r.leaf, r.witness) == r.root for r in rows)
    assert manifest.fold_up(rows[1].leaf, rows[0].witness) != rows[0].root


def test_empty_table_and_null_id(spark, documents):
    assert manifest.prove_documents(documents([])).count() == 0
    docs = documents(["a", "b"]).withColumn("doc_id", F.when(F.col("doc_id") > 0, F.col("doc_id")))
    assert {r.doc_id for r in manifest.prove_documents(docs).collect()} == {None, 1}
