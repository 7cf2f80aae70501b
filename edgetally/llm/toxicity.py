"""Toxicity scores by compression distance.

Two zstandard dictionaries are made, one from toxic and one from ordinary text. A window
of a text that compresses shorter with the toxic dictionary is nearer to toxic text. Both
dictionaries share a base of ordinary text, so windows without anything telling come out
equally long, and differ in what is typical of their own side. The differences of a text's
windows are turned into a chance by thresholds and weights calibrated on labelled texts.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from edgetally.llm import textbytes
from edgetally.llm.labelling import Sample, fold, labelled_sample
from edgetally.llm.quality import log_odds
from edgetally.sources.tables import read_table

WINDOW = 192
OVERLAP = 16
BASE_BYTES = 8192
SIDE_BYTES = 4096
TELLING = 6.0
HELD_OUT = (5, 0)


def windows(text: str | None) -> list[bytes]:
    """Overlapping windows over the whole lower-cased text; an empty text has none."""
    data = (text or "").encode().lower()
    return [data[i:i + WINDOW] for i in range(0, max(len(data) - OVERLAP, min(len(data), 1)), WINDOW - OVERLAP)]


def telling_words(texts: list[str], labels: list[int]) -> tuple[list[bytes], list[bytes]]:
    """Words that far more toxic than ordinary texts hold, and the reverse, most telling last."""
    seen, texts_of = (Counter(), Counter()), np.bincount(labels, minlength=2)
    for text, label in zip(texts, labels):
        seen[label].update(set(text.encode().lower().split()))
    sides: tuple[list, list] = ([], [])
    for word in seen[0].keys() | seen[1].keys():
        ordinary, toxic = seen[0][word], seen[1][word]
        share = (ordinary + toxic) / len(texts)
        if ordinary + toxic < 8 or share >= 1:
            continue
        surplus = ((toxic / texts_of[1] - ordinary / texts_of[0])
                   / np.sqrt(share * (1 - share) * (1 / texts_of).sum()))
        if abs(surplus) > (TELLING if surplus > 0 else TELLING / 3):
            sides[int(surplus > 0)].append((abs(surplus), word))
    toxic, ordinary = ([w for _, w in sorted(side)] for side in (sides[1], sides[0]))
    return toxic, ordinary


class Distance:
    """Compressors with the two dictionaries."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        import zstandard

        def compressor(content: bytes):
            return zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                compression_params=zstandard.ZstdCompressionParameters.from_level(
                    1, write_content_size=False, write_checksum=False, write_dict_id=False))

        self.toxic, self.ordinary = compressor(toxic), compressor(ordinary)

    def measures(self, text: str | None) -> np.ndarray:
        """Mean and largest saving by the toxic dictionary, and the share of windows with a clear one."""
        saved = np.array([len(self.ordinary.compress(w)) - len(self.toxic.compress(w)) for w in windows(text)] or [0])
        return np.array([saved.mean(), min(saved.max(), 12), (saved >= 2).mean(), np.log1p((saved >= 2).sum())])


def make_dictionaries(sample: Sample) -> tuple[bytes, bytes]:
    """Dictionary contents of the toxic and the ordinary side."""
    toxic, ordinary = telling_words(sample.texts, sample.labels)
    plain = b"".join(w for t, label in zip(sample.texts, sample.labels) if not label for w in windows(t)[:1])
    base, rest = plain[:BASE_BYTES], plain[BASE_BYTES:]
    own = b" ".join(toxic)[-SIDE_BYTES:]
    other = (rest + b" " + b" ".join(ordinary))[-len(own):] if own else b""
    return base + b" " + own + b" ", base + b" " + other + b" "


def calibrate(values: np.ndarray, labels: np.ndarray, share: float) -> np.ndarray:
    """Logistic weights (the last is the bias) by Newton steps; labels count by their true shares."""
    x = np.column_stack((values, np.ones(len(values))))
    weight = np.where(labels == 1, share, 1 - share) / np.maximum(np.bincount(labels, minlength=2), 1)[labels] * len(labels)
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - labels)) + 1e-2 * w
        w -= np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + 1e-2 * np.eye(len(w)), slope)
    return w


def train(sample: Sample) -> tuple[bytes, bytes, np.ndarray]:
    """The two dictionaries, made from half of the sample, and weights calibrated on the other half."""
    if len(set(sample.labels)) < 2:
        return b" " * 8, b" " * 8, np.array([0, 0, 0, 0, log_odds(sample.share)])
    dictionaries = make_dictionaries(Sample(sample.texts[::2], sample.labels[::2], sample.share)
                                     if len(set(sample.labels[::2])) == 2 else sample)
    distance = Distance(*dictionaries)
    values = np.array([distance.measures(t) for t in sample.texts[1::2] or sample.texts])
    return *dictionaries, calibrate(values, np.array(sample.labels[1::2] or sample.labels), sample.share)


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: tuple[int, int] = HELD_OUT) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score (0 to 1) and predicted (score >= 0.5).

    Learns from labelled documents outside the held-out fold, from at most 4,000 of each label
    (see ``labelled_sample``). Null and empty texts have no windows and get the score of a text
    without savings. Without labels of both kinds, all texts score the share of label 1.
    Repeated rows are scored alike.
    """
    folds, out = held_out
    toxic, ordinary, weights = train(labelled_sample(docs, labels, "toxic", fold(folds) != out))

    def judge(batches):
        distance = Distance(toxic, ordinary)
        for batch in textbytes.slices(batches):
            values = np.array([distance.measures(t) for t in batch.column("text").to_pylist()])
            chance = 1 / (1 + np.exp(-np.clip(values @ weights[:-1] + weights[-1], -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array(chance),
                                              pa.array((chance >= 0.5).astype(np.int32))],
                                             names=["doc_id", "held_out", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", (fold(folds) == out).alias("held_out"), "text").mapInArrow(
        judge, f"doc_id {kind}, held_out boolean, score double, predicted int")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document."""
    return score_toxicity(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
