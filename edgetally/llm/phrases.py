"""Phrases whose words keep company more often than chance, by dynamic itemset counting.

The corpus is dealt into shards that are scanned in a circle. Words are counted from the
first shard on. As soon as both halves of a longer phrase, its first and its last words but
one, have reached the threshold, the phrase is counted too, from the next shard on and for
one full circle. So all lengths are counted side by side, and a phrase whose parts are rare
is never counted at all (Brin, Motwani, Ullman and Tsur 1997).

Which phrases have reached the threshold is told to the tasks by a table of fixed size, at the
phrase's hashed slot: the step at which that happened. Phrases that share a slot may be counted
needlessly or early, but each for exactly one circle, so no count is wrong and none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgetally.llm import textbytes
from edgetally.session import ensure_checkpoint_dir, shared_dir
from edgetally.sources.tables import read_table

LONGEST = 4
SHARDS = 3
SLOT_BITS = 24
NEVER = 255
#: Text that a task looks at in one go, and counts that it holds before it passes them on.
SLICE_BYTES = 1 << 20
HELD = 1_000_000

BREAKS = np.zeros(256, dtype=bool)
BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
INSIDE = ~BREAKS
INSIDE[list(b" \t")] = False

COUNTS = "phrase bigint, words tinyint, since tinyint, n bigint"


def _windows(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Lower-cased bytes and text offsets; a very long text comes in several parts, cut at breaks."""
    data, offsets = textbytes.flat_bytes(batch.column("text"))
    start = 0
    if batch.num_rows == 1 and len(data) > 2 * SLICE_BYTES:
        breaks = np.flatnonzero(BREAKS[data])
        while start < len(data):
            at = np.searchsorted(breaks, start + SLICE_BYTES)
            stop = int(breaks[at]) + 1 if at < len(breaks) else len(data)
            yield textbytes.LOWER[data[start:stop]], np.array([0, stop - start])
            start = stop
    else:
        yield textbytes.LOWER[data], offsets


FACTOR = 0x9E3779B97F4A7C15


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse, modulo 2^64."""
    return tuple(np.cumprod(np.full(size, f % 2 ** 64, dtype=np.uint64)) for f in (FACTOR, pow(FACTOR, -1, 2 ** 64)))


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each word, from running sums over all bytes: wherever a word lies, its hash is the same."""
    power, inverse = _powers(1 << len(data).bit_length())
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(textbytes.BYTE_VALUES[data] * power[:len(data)], out=sums[1:])
    return textbytes.mix((sums[ends] - sums[starts]) * inverse[starts])


class Words:
    """The words of some texts, with hashes of all phrases that start at each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, salts: np.ndarray):
        self.data = data
        self.starts, self.ends = textbytes.word_spans(data, offsets, INSIDE)
        self.row = np.searchsorted(offsets, self.starts, "right") - 1
        piece = np.cumsum(BREAKS[data], dtype=np.int32)[self.starts]
        joined = (piece[1:] == piece[:-1]) & (self.row[1:] == self.row[:-1])
        word = textbytes.mix(hash_words(data, self.starts, self.ends) ^ salts[self.row])
        #: By length: the hash of the phrase from each word on, and whether it stays within a piece.
        self.phrases, self.whole = {1: word}, {1: np.ones(len(word), dtype=bool)}
        for size in range(2, LONGEST + 1):
            n = max(0, len(word) - size + 1)
            self.phrases[size] = textbytes.mix(
                self.phrases[size - 1][:n] * np.uint64(FACTOR) + word[size - 1:])
            self.whole[size] = self.whole[size - 1][:n] & joined[size - 2:]


def _slots(phrases: np.ndarray) -> np.ndarray:
    return (phrases >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _counted_since(words: Words, size: int, reached: np.ndarray) -> np.ndarray:
    """The step from which on each phrase is counted; beyond ``NEVER`` if it is not."""
    if size == 1:
        return np.zeros(len(words.starts), dtype=np.int16)
    known = reached[_slots(words.phrases[size - 1])].astype(np.int16)
    n = len(words.phrases[size])
    return np.maximum(known[:n], known[1:n + 1]) + 1


def _merge(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    phrase, size, since, n = (np.concatenate(x) for x in zip(*parts))
    order, first = textbytes.ordered_groups(phrase)
    at = np.flatnonzero(first)
    if not len(at):
        return phrase, size, since, n
    pick = order[at]
    return phrase[pick], size[pick], since[pick], np.add.reduceat(n[order], at)


def count_step(texts: DataFrame, step: int, shards: int, reached) -> DataFrame:
    """Count the phrases that are open at ``step`` in one shard; summed up within each task.

    Rows with 0 words have the number of words of a language, under its salt.
    """
    def rows(merged: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        phrase, size, since, n = merged
        return pa.RecordBatch.from_arrays(
            [pa.array(phrase.view(np.int64)), pa.array(size.astype(np.int8)), pa.array(since.astype(np.int8)),
             pa.array(n.astype(np.int64))], names=["phrase", "words", "since", "n"])

    def count(batches):
        table, held, size_held = reached.value, [], 0
        for batch in textbytes.slices(batches, limit=SLICE_BYTES):
            salts = batch.column("salt").to_numpy(zero_copy_only=False).view(np.uint64)
            for data, offsets in _windows(batch):
                words = Words(data, offsets, salts)
                if step < shards and len(words.row):
                    salt, n = np.unique(salts[words.row], return_counts=True)
                    held.append((salt, np.zeros(len(n), np.int16), np.zeros(len(n), np.int16), n))
                for size in range(1, LONGEST + 1):
                    since = _counted_since(words, size, table)
                    open_ = np.flatnonzero(words.whole[size] & (since <= step) & (since > step - shards))
                    if len(open_):
                        held.append(_merge([(words.phrases[size][open_], np.full(len(open_), size, np.int16),
                                             since[open_], np.ones(len(open_), np.int64))]))
                        size_held += len(held[-1][0])
            if size_held > 2 * HELD:
                held = [_merge(held)]
                size_held = len(held[0][0])
                if size_held > HELD:
                    yield rows(held[0])
                    held, size_held = [], 0
        if held:
            yield rows(_merge(held))

    return texts.mapInArrow(count, COUNTS)


def slot_table(phrases: DataFrame) -> np.ndarray:
    """Which slots hold any of the phrases. 2 MB at most reach the driver, whatever their number."""
    slot = F.shiftrightunsigned("phrase", 64 - SLOT_BITS) + 1
    maps = (phrases.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())
    table = np.zeros(1 << SLOT_BITS, dtype=bool)
    for bucket, bits in maps:
        flags = np.unpackbits(np.frombuffer(bits, dtype=np.uint8), bitorder="little")
        start = (bucket - 1) * len(flags)
        table[start:start + len(flags)] = flags[:len(table) - start]
    return table


def frequent_phrases(texts: DataFrame, folder: str, least: int, shards: int = SHARDS) -> DataFrame:
    """Exact counts of all phrases that occur ``least`` times: phrase (hashed), words and n.

    ``texts`` has text, salt (per language) and shard. Each step's open counts are written to
    ``folder``, so a restart or a lost executor repeats one step at most.
    """
    spark = texts.sparkSession
    reached = np.full(1 << SLOT_BITS, NEVER, dtype=np.uint8)
    step, last = 0, -1
    while step <= last + shards:
        shared = spark.sparkContext.broadcast(reached)
        counts = count_step(texts.where(F.col("shard") == step % shards), step, shards, shared)
        if step:
            counts = counts.unionByName(spark.read.parquet(f"{folder}/step={step - 1}")
                                        .where(F.col("since") > step - shards))
        (counts.groupBy("phrase", "words", "since").agg(F.sum("n").alias("n"))
         .write.parquet(f"{folder}/step={step}"))
        shared.unpersist()
        arrived = slot_table(spark.read.parquet(f"{folder}/step={step}")
                             .where((F.col("n") >= least) & F.col("words").between(1, LONGEST - 1)))
        arrived &= reached == NEVER
        if arrived.any():
            reached[arrived], last = step, step
        step += 1
    ended = F.col("step") - F.col("since") == shards - 1
    return (spark.read.parquet(folder).where(ended & ((F.col("n") >= least) | (F.col("words") == 0)))
            .select("phrase", "words", "n"))


def spell(texts: DataFrame, phrases: DataFrame, folder: str, shards: int = SHARDS) -> DataFrame:
    """Add ``lang`` and the ``text`` of each phrase, its words joined by single spaces.

    Most phrases occur in the first shard; only those still unknown are looked up in the next.
    """
    spark = texts.sparkSession
    unknown = phrases
    for shard in range(shards):
        wanted = spark.sparkContext.broadcast(np.packbits(slot_table(unknown)))

        def find(batches, wanted=wanted):
            table, seen = np.unpackbits(wanted.value).astype(bool), np.empty(0, dtype=np.uint64)
            for batch in textbytes.slices(batches, limit=SLICE_BYTES):
                salts = batch.column("salt").to_numpy(zero_copy_only=False).view(np.uint64)
                for data, offsets in _windows(batch):
                    words, raw = Words(data, offsets, salts), data.tobytes()
                    langs = batch.column("lang").to_pylist()
                    for size in range(1, LONGEST + 1):
                        hit = np.flatnonzero(words.whole[size] & table[_slots(words.phrases[size])])
                        keys, first = np.unique(words.phrases[size][hit], return_index=True)
                        new = ~np.isin(keys, seen)
                        keys, at = keys[new], hit[first[new]]
                        if not len(keys):
                            continue
                        # Found again and again, phrases are spelled once per task; what is
                        # remembered is bounded, and forgetting it only repeats rows.
                        seen = keys if len(seen) > HELD else np.concatenate((seen, keys))
                        spans = zip(words.starts[at].tolist(), words.ends[at + size - 1].tolist())
                        yield pa.RecordBatch.from_arrays([
                            pa.array(keys.view(np.int64)), pa.array([langs[r] for r in words.row[at].tolist()], pa.string()),
                            pa.array([b" ".join(raw[a:b].split()).decode() for a, b in spans], pa.string())],
                            names=["phrase", "lang", "text"])

        found = (texts.where(F.col("shard") == shard).mapInArrow(find, "phrase bigint, lang string, text string")
                 .groupBy("phrase").agg(F.min(F.struct("lang", "text")).alias("as")))
        unknown.join(found, "phrase", "left").select(
            "phrase", "words", "n", "as.lang", "as.text").write.parquet(f"{folder}/shard={shard}")
        unknown = spark.read.parquet(f"{folder}/shard={shard}").where("text is null").select("phrase", "words", "n")
        if unknown.isEmpty():
            break
    return spark.read.parquet(folder).where("text is not null").select("lang", F.col("text").alias("phrase"), "words", "n")


def _exact(name: str):
    return F.col(name).cast("decimal(20,0)")


def score_phrases(counts: DataFrame, absorbed: int, top: int) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r and score.

    ``counts`` has lang, phrase, words and n of every frequent phrase, single words included.
    """
    longer = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")
    parts = longer.select("*", cut).select(
        "lang", "phrase", "a", "k", F.explode(F.array(
            F.struct(F.lit(True).alias("left"), F.expr("substring_index(phrase, ' ', k)").alias("part")),
            F.struct(F.lit(False).alias("left"), F.expr("substring_index(phrase, ' ', k - words)").alias("part")))).alias("side"))
    part = counts.select("lang", F.col("phrase").alias("_part"), "n")
    sides = (parts.select("lang", "phrase", "a", "k", "side.*").withColumnRenamed("part", "_part").join(part, ["lang", "_part"])
             .groupBy("lang", "phrase", "a", "k").agg(F.max(F.when(F.col("left"), F.col("n"))).alias("l"),
                                                      F.max(F.when(~F.col("left"), F.col("n"))).alias("r")))
    score = F.expr("cast(cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r) as bigint)")
    scored = (sides.withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    # What a phrase of two words more repeats, the one between them repeats at least as often.
    within = longer.where("words > 2").select("lang", F.col("a").alias("around"), F.explode(F.array(
        F.expr("substring_index(phrase, ' ', words - 1)"), F.expr("substring_index(phrase, ' ', 1 - words)"))).alias("phrase"))
    covered = within.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
    kept = (scored.join(covered, ["lang", "phrase"], "left")
            .where(F.col("around").isNull() | (_exact("around") * 100 < _exact("a") * absorbed)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), F.asc("phrase"))
    return (kept.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def collocations(docs: DataFrame, least: int = 30, absorbed: int = 80, top: int = 2000,
                 shards: int = SHARDS) -> DataFrame:
    """The phrases of 2 to 4 words that hold together best, per language.

    A-Z are lower-cased; phrases stay between punctuation marks and line breaks. A phrase counts
    if it occurs ``least`` times, a, and scores floor(2000000 a / (l + r)) for the counts l and r
    of its two parts at its weakest cut, the first of these if several tie. Phrases are left out
    if a longer one covers ``absorbed`` percent of their occurrences. Returns lang, rank, phrase,
    a, l, r, n (words of the language) and score.

    A null language is ``und``. Null texts have no words. Repeated rows count each time. Without
    frequent phrases the result is empty. Phrases are told apart by 64-bit hashes while they are
    counted. Columns other than lang, text and doc_id are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    folder = shared_dir(spark, "phrases")
    lang = F.coalesce("lang", F.lit("und"))
    (docs.where("text is not null")
     .select(lang.alias("lang"), F.xxhash64(lang).alias("salt"), "text",
             F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).cast("int").alias("shard"))
     .write.partitionBy("shard").parquet(f"{folder}/texts"))
    texts = spark.read.schema("lang string, salt bigint, text string, shard int").parquet(f"{folder}/texts")
    frequent = frequent_phrases(texts, f"{folder}/counts", least, shards)
    counts = spell(texts, frequent.where("words > 0"), f"{folder}/spelled", shards)
    totals = (texts.select("lang", "salt").distinct()
              .join(frequent.where("words = 0").select(F.col("phrase").alias("salt"), "n"), "salt").select("lang", "n"))
    return (score_phrases(counts, absorbed, top).join(F.broadcast(totals), "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language over all documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
