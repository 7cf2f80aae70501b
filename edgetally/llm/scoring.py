"""Score documents with a language model learned from the collection itself.

Two scores are given for every text: its log10 probability under the context-mixing
model, and that of a word model with add-one smoothing to hold it against.

Word counts do not fit one machine, so documents are dealt into blocks of some megabytes.
A block asks for the counts of its distinct words only, packed by hash range; each range
adds up what all blocks have seen and answers every block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.llm import mixingmodel, textbytes
from edgetally.llm.labelling import fold
from edgetally.session import ensure_checkpoint_dir
from edgetally.sources.tables import read_table

BLOCK_BYTES = 8 << 20
SLICE = 2 << 20
PIECES = 32
#: What texts tell about weights is kept to such parts, so that sums do not depend on their order.
GRAIN = 2.0 ** -10
HELD_OUT = (7, 2)


def summed(texts: DataFrame, measure: Callable[..., np.ndarray], size: int) -> np.ndarray:
    """The sum of ``measure`` (a vector) over tallies of all texts, added up piece by piece."""
    size += -size % PIECES

    def count(batches):
        total = None
        for found in mixingmodel.tallies(b.column("text") for b in textbytes.slices(batches, limit=SLICE)):
            own = measure(*found)
            total = own if total is None else total + own
        if total is not None:
            total = np.pad(total, (0, size - len(total)))
            yield pa.RecordBatch.from_arrays([pa.array(range(PIECES), pa.int32()), pa.array(
                [x.tobytes() for x in np.split(total, PIECES)], pa.binary())], names=["piece", "total"])

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, packed in zip(*(c.to_pylist() for c in batch.columns)):
                total[piece] = total.get(piece, 0) + np.frombuffer(packed)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), pa.array(
            [x.tobytes() for x in total.values()], pa.binary())], names=["piece", "total"])

    out = np.zeros((PIECES, size // PIECES))
    for r in (texts.select("text").mapInArrow(count, "piece int, total binary")
              .repartition(PIECES, "piece").mapInArrow(add, "piece int, total binary").collect()):
        out[r["piece"]] = np.frombuffer(r["total"])
    return out.ravel()


def train(docs: DataFrame, learns: Column) -> mixingmodel.Model:
    """A model of all learnable texts: they are read once to count contexts, once to fit weights."""
    known = docs.where(learns)
    orders = len(mixingmodel.ORDERS)
    counts = summed(known, lambda keys, times, _: mixingmodel.count_bits(keys, times).ravel(),
                    orders * (2 << mixingmodel.SLOT_BITS)).reshape(orders, -1)
    model = mixingmodel.Model(counts)
    shared = docs.sparkSession.sparkContext.broadcast((model, counts.astype(np.float32)))

    def evidence(keys: np.ndarray, times: np.ndarray, texts: np.ndarray) -> np.ndarray:
        start, counts = shared.value
        return np.rint(start.evidence(counts, keys, times, texts) / GRAIN) * GRAIN

    model.settle(summed(known, evidence, model.evidence_size))
    shared.destroy()
    return model


def block_words(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, where each text's start, and the distinct ones sorted."""
    found = [textbytes.words_of(b.column("text"), mixingmodel.TOKEN_BYTES)
             for b in textbytes.slices(table.to_batches(), limit=SLICE)]
    words = np.concatenate([w for w, _ in found])
    return words, np.concatenate(([0], np.cumsum(np.concatenate([np.diff(f) for _, f in found])))), np.unique(words)


def score_documents(docs: DataFrame, held_out: tuple[int, int] = HELD_OUT) -> DataFrame:
    """Scores of every document under both models, learned from those that are not held out.

    Returns doc_id, held_out, n_tokens (words, and one end), n_known (tokens that occur in what
    was learned from), train_tokens, base_score, score and bits_per_byte (of the lower-cased
    words, each with a separator). Words are runs without ASCII white space. A null text counts
    as empty: it has an end only. Rows that repeat a doc_id are counted and scored each. When
    nothing was learned from, the base counts are 0.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    folds, out = held_out
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), (fold(folds) == out).alias("held_out"))
    totals = docs.agg(F.sum(F.octet_length("text") + 1), F.count_if(~F.col("held_out"))).first()
    size, ends = totals[0] or 0, totals[1]
    model = docs.sparkSession.sparkContext.broadcast(train(docs, ~F.col("held_out")))
    n_blocks = max(1, -(-size // BLOCK_BYTES))
    pieces = n_blocks
    width = (1 << 64) // pieces + 1
    blocks = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", F.crc32(F.col("text").cast("binary"))), F.lit(n_blocks)).cast("int"))

    def ask(table: pa.Table) -> pa.Table:
        words, firsts, own = block_words(table)
        learned = np.repeat(~table.column("held_out").to_numpy(), np.diff(firsts))
        times = np.bincount(np.searchsorted(own, words[learned]), minlength=len(own)).astype(np.uint32)
        cuts = np.searchsorted(own, np.array([width * i for i in range(1, pieces)], dtype=np.uint64))
        return pa.table([pa.array([table.column("block")[0].as_py()] * pieces, pa.int32()), pa.array(range(pieces), pa.int32()),
                         pa.array([x.tobytes() for x in np.split(own, cuts)], pa.binary()),
                         pa.array([x.tobytes() for x in np.split(times, cuts)], pa.binary())],
                        names=["block", "piece", "words", "times"])

    def answer(table: pa.Table) -> pa.Table:
        words = [np.frombuffer(x, np.uint64) for x in table.column("words").to_pylist()]
        times = np.concatenate([np.frombuffer(x, np.uint32) for x in table.column("times").to_pylist()])
        known, name = np.unique(np.concatenate(words), return_inverse=True)
        total = np.bincount(name, weights=times, minlength=len(known)).astype(np.int64)
        counts = np.split(total[name], np.cumsum([len(w) for w in words])[:-1])
        first = np.arange(table.num_rows) == 0
        return pa.table([table.column("block"), table.column("piece"), pa.array([x.tobytes() for x in counts], pa.binary()),
                         pa.array(first * total.sum()), pa.array(first * (total > 0).sum())],
                        names=["block", "piece", "counts", "tokens", "distinct"])

    answers = (blocks.groupBy("block").applyInArrow(ask, "block int, piece int, words binary, times binary")
               .groupBy("piece").applyInArrow(answer, "block int, piece int, counts binary, tokens bigint, distinct bigint")
               .checkpoint())
    tokens, vocabulary = (x or 0 for x in answers.agg(F.sum("tokens"), F.sum("distinct")).first())
    tokens, vocabulary = tokens + ends, vocabulary + (ends > 0)
    below = np.log10(tokens + vocabulary + 1)

    def judge(texts: pa.Table, counts: pa.Table) -> pa.Table:
        words, firsts, own = block_words(texts)
        parts = sorted(zip(counts.column("piece").to_pylist(), counts.column("counts").to_pylist()))
        count = np.concatenate([np.frombuffer(x, np.int64) for _, x in parts])[np.searchsorted(own, words)]
        sums = lambda x: np.diff(np.concatenate(([0], np.cumsum(x)))[firsts])
        n = np.diff(firsts) + 1
        spelled, symbols = [], []
        for batch in textbytes.slices(texts.to_batches(), limit=SLICE):
            stream = mixingmodel.Stream(batch.column("text"))
            chance = model.value.spell(stream.keys)
            chance[~stream.scored] = 0
            spelled.append(np.add.reduceat(chance, stream.tokens))
            symbols.append(stream.stop - stream.begin)
        begin = firsts[:-1] + np.arange(len(n))
        rows = np.repeat(np.arange(len(n)), n - 1)
        place = np.arange(len(words)) - firsts[rows]
        often = np.insert(count, firsts[1:], ends) / max(tokens, 1)
        before = np.insert(mixingmodel.earlier_in_text(words, rows) / np.maximum(place, 1), firsts[1:], 0)
        with np.errstate(divide="ignore"):  # a word that was never seen has no chance as a word
            logs = np.stack((np.concatenate(spelled), np.log10(often), np.log10(before)))
        score = np.add.reduceat(mixingmodel.combine(logs, begin), begin)
        symbols = np.concatenate(symbols)
        return pa.table([texts.column("doc_id"), texts.column("held_out"), pa.array(n), pa.array(sums(count > 0) + (ends > 0)),
                         pa.array(np.full(len(n), tokens)), pa.array(sums(np.log10(count + 1.0)) + np.log10(ends + 1.0) - n * below),
                         pa.array(score), pa.array(-score / np.log10(2) / symbols)],
                        names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return blocks.groupBy("block").cogroup(answers.select("block", "piece", "counts").groupBy("block")).applyInArrow(
        judge, f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
               "base_score double, score double, bits_per_byte double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return score_documents(read_table(spark, tables_dir, "documents"))
