"""Near-duplicate documents by ProbMinHash signatures, banding and exact checks.

ProbMinHash (Ertl 2020) lets every weighted shingle of a text arrive as a Poisson
process whose rate is the shingle's weight; each arrival draws a register, and a
register keeps its earliest arrival. Two texts agree in a register with the probability
Jaccard similarity of their weighted shingles. Shingles whose next arrival is later than
every register's are done, so nearly all are visited once. Every distinct shingle weighs 1
here, however often a text repeats it, as the exact checks compare plain sets.

Texts with equal words are folded first. Texts that share a band are compared with the
head of their bucket; what agrees is joined into classes. This is repeated with other heads
and with buckets of texts that agree in several bands, for those outside the head's class.
Every round compares each member once, so a large group costs a few comparisons per member.

Heads miss copies that resemble each other but no head. So the texts of all buckets that still
hold several classes are then compared with every text of another class, except where sizes
and rare shingles show that a pair cannot be similar enough (as in PPJoin); none is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.llm import textbytes
from edgetally.session import ensure_checkpoint_dir
from edgetally.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS = 25
BAND_ROWS = 5
#: Each round's buckets: texts that agree in a band and in those so many places further on.
FINER = ((), (), (1,), (2,), (1, 2))
#: Shingles are ranked by how often their slot occurs. Shared slots cost comparisons, not pairs.
SLOT_BITS = 20
#: Documents that are to be compared are told to all tasks by so many slots at most (64 MB).
WANTED_SLOTS = 1 << 22
#: Rows of ids that one task handles.
TASK_ROWS = 200_000
#: Texts with the same rare shingle are compared in groups of about so many.
GROUP = 500


def shingles(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """A hash of every run of ``size`` words; a shorter text is one shingle."""
    size = min(size, len(words))
    if not size:
        return words
    total = np.zeros(len(words) - size + 1, dtype=np.uint64)
    for step in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[step:step + len(total)]
    return textbytes.mix(total)


def signatures(elements: np.ndarray, weights: np.ndarray, texts: np.ndarray, count: int, registers: int) -> np.ndarray:
    """For each of ``count`` texts, the element that arrives first in each register.

    ``texts`` has the text of each element. All texts advance together, one arrival of every
    element that may still matter per round.
    """
    arrival = np.full(count * registers, np.inf)
    holder = np.zeros(count * registers, dtype=np.uint64)
    clock, state = np.zeros(len(elements)), elements
    while len(elements):
        state = textbytes.mix(state + np.uint64(0x9E3779B97F4A7C15))
        clock = clock - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53) / weights
        register = (textbytes.mix(state ^ np.uint64(0xD1B54A32D192ED03)) % np.uint64(registers)).astype(np.int64)
        cell = texts * registers + register
        np.minimum.at(arrival, cell, clock)
        first = arrival[cell] == clock
        holder[cell[first]] = elements[first]
        going = clock < arrival.reshape(count, registers).max(axis=1)[texts]
        elements, weights, texts = elements[going], weights[going], texts[going]
        clock, state = clock[going], state[going]
    return holder.reshape(count, registers)


def band_hashes(holders: np.ndarray, bands: int) -> np.ndarray:
    """One hash for each text and band of registers."""
    rows = holders.reshape(len(holders), bands, -1)
    total = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(holders), 1))
    for i in range(rows.shape[2]):
        total = textbytes.mix(total * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, i])
    return total.view(np.int64)


def with_bands(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """doc_id, two 64-bit fingerprints of the word sequence, and the band hashes."""

    def sign(batches):
        for batch in textbytes.slices(batches):
            words, firsts = textbytes.words_of(batch.column("text"))
            prints = np.zeros((2, batch.num_rows), dtype=np.uint64)
            found = []
            for i in range(batch.num_rows):
                own = words[firsts[i]:firsts[i + 1]]
                place = textbytes.mix(np.arange(1, len(own) + 1, dtype=np.uint64))
                prints[0, i] = (own * (place | np.uint64(1))).sum(dtype=np.uint64)
                prints[1, i] = textbytes.mix(own ^ place).sum(dtype=np.uint64) + np.uint64(len(own))
                found.append(np.unique(shingles(own)))
            elements = np.concatenate(found)
            holders = signatures(elements, np.ones(len(elements)),
                                 np.repeat(np.arange(batch.num_rows), [len(x) for x in found]), batch.num_rows, bands * rows)
            hashes = band_hashes(holders, bands)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(prints[0].view(np.int64)), pa.array(prints[1].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.arange(0, hashes.size + 1, bands), pa.int32()),
                                         pa.array(hashes.ravel()))], names=["doc_id", "print_a", "print_b", "bands"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sign, "doc_id bigint, print_a bigint, print_b bigint, bands array<bigint>")


def pinned(df: DataFrame) -> DataFrame:
    """A checkpoint of ``df`` in no more partitions than its rows need.

    The rounds below shuffle small tables of ids many times; each partition costs files.
    """
    df = df.checkpoint()
    return df.coalesce(df.count() // TASK_ROWS + 1)


def texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts whose doc_id is among ``ids`` (one column), and perhaps a few others.

    Ids are looked up by their slot in a table of bounded size before anything is shuffled.
    """
    slot = lambda column: F.pmod(F.xxhash64(column), F.lit(WANTED_SLOTS))
    wanted = ids.select(slot(F.col(ids.columns[0])).alias("_slot")).distinct()
    return texts.join(F.broadcast(wanted), slot(F.col("doc_id")) == F.col("_slot"), "left_semi")


def similar_pairs(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Keep the pairs (a, b) whose sets of shingles have Jaccard similarity ``threshold`` or more."""

    def compare(batches):
        for batch in textbytes.slices(textbytes.slices(batches, "text_a"), "text_b"):
            sides = [textbytes.words_of(batch.column(c)) for c in ("text_a", "text_b")]
            keep = np.zeros(batch.num_rows, dtype=bool)
            for i in range(batch.num_rows):
                a, b = (np.unique(shingles(words[at[i]:at[i + 1]])) for words, at in sides)
                if min(len(a), len(b)) >= threshold * max(len(a), len(b)):
                    both = len(a) + len(b) - len(np.unique(np.concatenate((a, b))))
                    keep[i] = both >= threshold * (len(a) + len(b) - both) - 1e-9
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    texts = texts_of(texts, pairs.select(F.explode(F.array("a", "b"))))
    left = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(
        compare, "a bigint, b bigint")


def rare_shingles(texts: DataFrame, threshold: float) -> DataFrame:
    """The rarest shingles of each text, enough that similar texts have one in common.

    ``texts`` has id, class_id and text. Returns id, class_id, size (distinct shingles), token,
    place (rarer shingles of the text) and core: whether a text at least as large that is
    similar must share a token up to here.
    """
    shift = np.uint64(64 - SLOT_BITS)

    def count(batches):
        total = np.zeros(1 << SLOT_BITS, dtype=np.int64)
        for batch in textbytes.slices(batches):
            words, firsts = textbytes.words_of(batch.column("text"))
            for i in range(batch.num_rows):
                total += 0 if firsts[i] == firsts[i + 1] else np.bincount(
                    (np.unique(shingles(words[firsts[i]:firsts[i + 1]])) >> shift).astype(np.int64), minlength=len(total))
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(total[slots])], names=["slot", "n"])

    often = np.zeros(1 << SLOT_BITS, dtype=np.int64)
    counts = texts.select("text").mapInArrow(count, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    often[counts.column("slot").to_numpy()] = counts.column("n").to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(often)

    def pick(batches):
        often = shared.value
        for batch in textbytes.slices(batches):
            words, firsts = textbytes.words_of(batch.column("text"))
            tokens, places, sizes, cores = [], [], [], []
            for i in range(batch.num_rows):
                own = np.unique(shingles(words[firsts[i]:firsts[i + 1]]))
                n = len(own)
                own = own[np.argsort(often[(own >> shift).astype(np.int64)], kind="stable")]
                # The overlap with any similar text, and with one at least as large.
                least, larger = (int(np.ceil(share * n - 1e-6)) for share in (threshold, 2 * threshold / (1 + threshold)))
                tokens.append(own[:n - least + 1])
                places.append(np.arange(len(tokens[-1])))
                cores.append(places[-1] <= n - larger)
                sizes.append(n)
            rows = np.repeat(np.arange(batch.num_rows), [len(x) for x in tokens])
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(rows)), batch.column("class_id").take(pa.array(rows)),
                pa.array(np.array(sizes, dtype=np.int64)[rows]), pa.array(np.concatenate(tokens).view(np.int64)),
                pa.array(np.concatenate(places)), pa.array(np.concatenate(cores))],
                names=["id", "class_id", "size", "token", "place", "core"])

    return texts.mapInArrow(pick, "id bigint, class_id bigint, size bigint, token bigint, place bigint, core boolean")


def possible_pairs(texts: DataFrame, threshold: float) -> DataFrame:
    """All pairs (a, b) of different classes that may be similar, by what their rare shingles allow."""
    rare = rare_shingles(texts, threshold).checkpoint()
    split = (rare.groupBy("token").agg(F.count(F.lit(1)).alias("n"), F.min("class_id").alias("x"), F.max("class_id").alias("y"),
                                       F.max("core").alias("core"))
             .where("x != y and core").select("token", F.ceil(F.col("n") / GROUP).cast("int").alias("parts")))
    rare = rare.join(split, "token")
    large = rare.withColumn("part", F.pmod(F.xxhash64("id"), "parts")).alias("l")
    small = rare.where("core").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).alias("s")
    # What both have from their first common shingle on bounds the overlap.
    return (large.join(small, F.expr(f"""
        l.token = s.token and l.part = s.part and l.class_id != s.class_id
        and (l.size > s.size or l.size = s.size and l.id > s.id)
        and least(l.size - l.place, s.size - s.place) >= {threshold / (1 + threshold)!r} * (l.size + s.size) - 1e-6"""))
        .select(F.greatest("l.id", "s.id").alias("a"), F.least("l.id", "s.id").alias("b")).distinct())


def connected(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: id, class_id.

    Alternates two steps until nothing changes: every id's larger neighbours move to its
    smallest neighbour, then its smaller ones do. The number of links never grows, and a
    chain's length falls with every round.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        links = (large.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
            .select("x.a", "x.b").where("a > b").distinct())
        links = pinned(links)
        now = links.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("class_id"))
        state = now


def near_duplicates(docs: DataFrame, threshold: float = SIMILARITY, bands: int = BANDS,
                    band_rows: int = BAND_ROWS) -> DataFrame:
    """One row per document: doc_id and class_id, the smallest doc_id of its class.

    Classes are the connected documents whose five-word shingles have a Jaccard similarity
    of 0.8 or more. Words are lower-cased runs of letters, digits and non-ASCII characters;
    a text of fewer than five words is one shingle. Texts without words (null and empty ones
    too) are alike. Rows that repeat a doc_id share its class; a null doc_id is a class of
    its own, null.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = with_bands(docs.where("doc_id is not null"), bands, band_rows).checkpoint()
    # Fold equal word sequences: bands are equal within a fold, so any one of them will do.
    folds = signed.groupBy("print_a", "print_b").agg(F.min("doc_id").alias("fold"), F.first("bands").alias("bands"))
    folds = folds.checkpoint()
    members = (signed.select("doc_id", "print_a", "print_b")
               .join(folds.select("print_a", "print_b", "fold"), ["print_a", "print_b"]).select("doc_id", "fold"))
    other = lambda step: F.expr(f"bands[(band + {step}) % {bands}]")
    buckets = (folds.select("fold", "bands", F.posexplode("bands").alias("band", "hash"))
               .select("fold", F.array(*[F.xxhash64("band", "hash", *[other(s) for s in steps])
                                         for steps in FINER]).alias("keys")))
    shared = buckets.groupBy(F.col("keys")[0].alias("key")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    crowded = buckets.join(shared, F.col("keys")[0] == F.col("key")).select("fold", "keys")
    crowded = pinned(crowded)
    classes = folds.select(F.col("fold").alias("id"), F.col("fold").alias("class_id")).limit(0)
    tested = links = None

    def labelled_by(turn: int) -> DataFrame:
        return (crowded.join(classes, F.col("fold") == F.col("id"), "left")
                .select(F.col("keys")[turn].alias("bucket"), "fold", F.coalesce("class_id", "fold").alias("class_id")))

    for turn in range(len(FINER)):
        labelled = labelled_by(turn)
        # Another member heads each bucket in every round; the first round takes the smallest id.
        rank = F.xxhash64("fold", F.lit(turn)) if turn else F.lit(0)
        heads = (labelled.groupBy("bucket").agg(F.min(F.struct(rank.alias("r"), "fold", "class_id")).alias("h"))
                 .select("bucket", F.col("h.fold").alias("head"), F.col("h.class_id").alias("head_class")))
        pairs = (labelled.join(heads, "bucket").where("class_id != head_class")
                 .select(F.greatest("fold", "head").alias("a"), F.least("fold", "head").alias("b")).distinct())
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = pinned(pairs)
        if pairs.isEmpty():
            continue
        tested = pairs if tested is None else tested.union(pairs)
        found = pinned(similar_pairs(pairs, docs, threshold))
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            classes = connected(links)

    labelled = labelled_by(0)
    mixed = labelled.groupBy("bucket").agg(F.min("class_id").alias("x"), F.max("class_id").alias("y")).where("x != y")
    unsettled = labelled.join(mixed, "bucket", "left_semi").select(F.col("fold").alias("id"), "class_id").distinct()
    unsettled = pinned(unsettled)
    if not unsettled.isEmpty():
        rest = (texts_of(docs, unsettled.select("id")).join(unsettled, F.col("doc_id") == F.col("id"))
                .select("id", "class_id", "text").checkpoint())
        pairs = pinned(possible_pairs(rest, threshold).join(tested, ["a", "b"], "left_anti"))
        found = pinned(similar_pairs(pairs, docs, threshold))
        if not found.isEmpty():
            classes = connected(found if links is None else links.union(found))

    named = (members.join(classes, F.col("fold") == F.col("id"), "left")
             .select("doc_id", F.coalesce("class_id", "fold").alias("class_id")))
    return named.union(docs.where("doc_id is null").select("doc_id", F.lit(None).cast("long")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents whose doc_id is the smallest of their near-duplicate class.

    Rows that repeat such a doc_id, and rows without one, stay.
    """
    dropped = near_duplicates(docs).where("doc_id != class_id").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(dropped, F.col("doc_id") == F.col("_id"), "left_anti")


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
