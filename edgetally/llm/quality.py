"""Quality scores from supervised subword embeddings.

A document is the average of the learned vectors of its hashed words and character
n-grams, followed by a softmax over the two labels (as in fastText). The model is
trained by stochastic gradient descent in numpy. For scoring, each vector's effect on
the softmax is worked out once, so a text costs one table lookup per n-gram.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from edgetally.llm import textbytes
from edgetally.llm.labelling import Sample, fold, labelled_sample
from edgetally.sources.tables import read_table

HASH_BITS = 18
WIDTH = 8
GRAMS = (2, 3, 4)
EPOCHS = 5
RATE = 0.5
HELD_OUT = (3, 1)

TOKEN_BYTES = np.ones(256, dtype=bool)
TOKEN_BYTES[[32, 9, 10, 11, 12, 13]] = False


def features(data: np.ndarray, offsets: np.ndarray, bits: int = HASH_BITS):
    """Hash slots of words and character n-grams, each with the bounds of every text's own."""
    starts, ends = textbytes.word_spans(data, offsets, TOKEN_BYTES)
    words = textbytes.word_hashes(data, starts, ends) >> np.uint64(64 - bits)
    yield words.astype(np.int64), *(np.searchsorted(starts, edge) for edge in (offsets[:-1], offsets[1:]))
    wide = data.astype(np.uint32)
    for n in GRAMS:
        if len(data) < n:
            continue
        code = np.full(len(data) - n + 1, n, dtype=np.uint32)
        for i in range(n):
            code = code * np.uint32(0x01000193) ^ wide[i:len(data) - n + 1 + i]
        code *= np.uint32(0x9E3779B1)
        last = np.maximum(offsets[1:] - n + 1, offsets[:-1])
        yield (code >> np.uint32(32 - bits)).astype(np.int64), np.minimum(offsets[:-1], len(code)), np.minimum(last, len(code))


def train(sample: Sample, epochs: int = EPOCHS, rate: float = RATE) -> tuple[np.ndarray, float]:
    """What each hash slot adds to the log odds of label 1, and the bias.

    Labels weigh alike in training; the bias then restores their true shares.
    """
    rng = np.random.default_rng(0)
    vectors = rng.uniform(-1 / WIDTH, 1 / WIDTH, (1 << HASH_BITS, WIDTH)).astype(np.float32)
    output = np.zeros((WIDTH, 2), dtype=np.float32)
    # All texts' slots lie in two arrays with room for the most there can be. Memory is taken only
    # as they fill up, and given back as a whole; many small arrays would leave the heap in pieces.
    room = sum(len(text.encode()) for text in sample.texts) * (1 + len(GRAMS))
    all_slots, all_shares, ends = np.empty(room, np.int32), np.empty(room, np.float32), [0]
    for text in sample.texts:
        slots = np.concatenate([s[a[0]:b[0]] for s, a, b in features(
            *textbytes.flat_bytes(pa.array([text])))] or [np.empty(0, np.int64)])
        slots, counts = np.unique(slots, return_counts=True)
        ends.append(ends[-1] + len(slots))
        all_slots[ends[-2]:ends[-1]], all_shares[ends[-2]:ends[-1]] = slots, counts / max(1, counts.sum())
    labels = np.array(sample.labels)
    if len(set(sample.labels)) < 2:
        return np.zeros(1 << HASH_BITS, np.float32), log_odds(sample.share)
    weight = len(labels) / 2 / np.bincount(labels, minlength=2)
    steps = epochs * len(labels)
    for step in range(steps):
        if step % len(labels) == 0:
            turn = rng.permutation(len(labels))
        i = turn[step % len(labels)]
        slots, share = all_slots[ends[i]:ends[i + 1]], all_shares[ends[i]:ends[i + 1]]
        if not len(slots):
            continue
        hidden = share @ vectors[slots]
        logits = hidden @ output
        chance = np.exp(logits - logits.max())
        chance /= chance.sum()
        chance[labels[i]] -= 1
        chance *= rate * (1 - step / steps) * weight[labels[i]]
        back = output @ chance
        output -= np.outer(hidden, chance)
        # Every vector moves by its share of the gradient, scaled up as averages are small.
        vectors[slots] -= np.outer(share * min(len(slots), 100), back)
    return vectors @ (output[:, 1] - output[:, 0]), log_odds(sample.share)


def log_odds(share: float) -> float:
    share = min(max(share, 1e-3), 1 - 1e-3)
    return float(np.log(share / (1 - share)))


def score(column: pa.Array, effect: np.ndarray, bias: float) -> np.ndarray:
    """The chance of label 1 of every text."""
    data, offsets = textbytes.flat_bytes(column)
    total, count = np.zeros(len(column)), np.zeros(len(column))
    for slots, first, last in features(data, offsets):
        run = np.concatenate(([0.0], np.cumsum(effect[slots], dtype=np.float64)))
        total += run[last] - run[first]
        count += last - first
    return 1 / (1 + np.exp(-np.clip(total / np.maximum(count, 1) + bias, -500, 500)))


def score_quality(docs: DataFrame, labels: DataFrame, held_out: tuple[int, int] = HELD_OUT) -> DataFrame:
    """Quality of every document: doc_id, held_out, score (0 to 1) and predicted (score >= 0.5).

    Learns from labelled documents outside the held-out fold, from at most 4,000 of each label
    (see ``labelled_sample``). A null or empty text scores the share of label 1. Without labels
    of both kinds every text does. Repeated rows are scored alike.
    """
    folds, out = held_out
    effect, bias = train(labelled_sample(docs, labels, "quality", fold(folds) != out))
    model = docs.sparkSession.sparkContext.broadcast(effect)

    def judge(batches):
        for batch in textbytes.slices(batches):
            chance = score(batch.column("text"), model.value, bias)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(chance),
                                              pa.array((chance >= 0.5).astype(np.int32))],
                                             names=["doc_id", "held_out", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", (fold(folds) == out).alias("held_out"), "text").mapInArrow(
        judge, f"doc_id {kind}, held_out boolean, score double, predicted int")


def keep_good(docs: DataFrame, labels: DataFrame, held_out: tuple[int, int] = HELD_OUT) -> DataFrame:
    """The documents that are not predicted to be of low quality, with all their columns, in one pass."""
    effect, bias = train(labelled_sample(docs, labels, "quality", fold(held_out[0]) != held_out[1]))
    model = docs.sparkSession.sparkContext.broadcast(effect)

    def keep(batches):
        for batch in textbytes.slices(batches):
            yield batch.filter(pa.array(score(batch.column("text"), model.value, bias) >= 0.5))

    return docs.mapInArrow(keep, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document."""
    return score_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
