"""Find passages of test sets in training documents with suffix arrays.

Every task builds a suffix array over the words of a bounded shard of documents and
looks every suffix of the test items up by binary search, equal ones once. The depth of a
search is the longest verbatim match of that suffix; its interval lists all places in the
shard. Matches at successive places are joined a bounded number at a time, so that a text
and an item which repeat one word over and over need no more memory than others.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.llm import textbytes
from edgetally.sources.tables import read_table

WINDOW_WORDS = 10
MAX_TEST_BYTES = 64 << 20
JOINED_AT_ONCE = 1 << 20


def suffix_array(words: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in the order of their first ``depth`` words, by doubling; words are ranks from 1.

    Returns the positions and the words followed by ``depth`` zeros, so that a suffix that
    ends early sorts first.
    """
    n = len(words)
    padded = np.concatenate((words, np.zeros(max(depth, 1), dtype=words.dtype))).astype(np.uint64)
    if n == 0:
        return np.empty(0, dtype=np.int64), padded
    place = max(1, int(n).bit_length())
    width = max(1, int(words.max()).bit_length())
    rank, covered = padded[:n], 1
    while covered < depth or covered == 1:
        # As many steps of the current rank as fit beside the position in 64 bits.
        steps = max(1, (64 - place) // width)
        if steps == 1:
            order = np.lexsort((np.append(rank[covered:], np.zeros(min(covered, n), np.uint64)), rank))
            later = np.append(rank[covered:], np.zeros(min(covered, n), np.uint64))
            changed = (rank[order][1:] != rank[order][:-1]) | (later[order][1:] != later[order][:-1])
            steps = 2
        else:
            key = np.zeros(n, dtype=np.uint64)
            for step in range(steps):
                key <<= np.uint64(width)
                shift = step * covered
                if shift < n:
                    key[:n - shift] |= rank[shift:]
            packed = np.sort((key << np.uint64(place)) | np.arange(n, dtype=np.uint64))
            order = (packed & np.uint64((1 << place) - 1)).astype(np.int64)
            packed >>= np.uint64(place)
            changed = packed[1:] != packed[:-1]
        covered *= steps
        if covered >= depth or changed.all():
            break
        rank = np.empty(n, dtype=np.uint64)
        rank[order] = np.concatenate(([1], np.cumsum(changed) + 1)).astype(np.uint64)
        width = max(1, int(rank.max()).bit_length())
    return order, padded


def longest_matches(order: np.ndarray, padded: np.ndarray, words: np.ndarray, starts: np.ndarray,
                    sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every test suffix, given by its first word in ``words`` (ranks, 0 where unknown): the length
    of its longest match, up to its size, and the interval of suffixes that have it."""
    low = np.zeros(len(starts), dtype=np.int64)
    high = np.full(len(starts), len(order), dtype=np.int64)
    length = np.zeros(len(starts), dtype=np.int64)
    live = np.arange(len(starts))
    for step in range(int(sizes.max(initial=0))):
        live = live[step < sizes[live]]
        wanted = words[starts[live] + step]
        bounds = []
        for side in (0, 1):
            a, b = low[live].copy(), high[live].copy()
            while (open_ := a < b).any():
                middle = (a + b) >> 1
                here = padded[order[np.minimum(middle, len(order) - 1)] + step]
                right = open_ & ((here < wanted) | ((here == wanted) if side else False))
                a = np.where(right, middle + 1, a)
                b = np.where(open_ & ~right, middle, b)
            bounds.append(a)
        found = (wanted > 0) & (bounds[0] < bounds[1])
        live = live[found]
        if not len(live):
            break
        low[live], high[live] = bounds[0][found], bounds[1][found]
        length[live] = step + 1
    return length, low, high


class TestItems:
    """Test items as word hashes, ready to be looked up in any shard."""

    __test__ = False

    def __init__(self, ids: list, texts: list[str | None], window: int):
        hashes, firsts = textbytes.words_of(pa.array(texts, pa.string()))
        counts = np.diff(firsts)
        self.ids, self.window = np.array([str(i) for i in ids], dtype=object), window
        self.vocabulary, words = np.unique(hashes, return_inverse=True)
        self.words = words.astype(np.int32)
        #: The item of each word, and the size of a window that starts there.
        self.item = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        self.needed = np.minimum(counts, window).astype(np.int32)[self.item]
        begin = np.flatnonzero(np.arange(len(words)) + self.needed <= firsts[1:][self.item])
        key = self.needed[begin].astype(np.uint64)
        for step in range(window):
            inside = step < self.needed[begin]
            word = self.vocabulary[self.words[np.where(inside, begin + step, 0)]] if len(begin) else key
            key = textbytes.mix(key * np.uint64(0x9E3779B97F4A7C15) + np.where(inside, word, np.uint64(0)))
        order, first = textbytes.ordered_groups(key)
        #: Places of equal windows side by side, and where each distinct window's places start.
        self.places = begin[order].astype(np.int32)
        self.cuts = np.append(np.flatnonzero(first), len(order))

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """First word and size of each distinct window."""
        starts = self.places[self.cuts[:-1]]
        return starts, self.needed[starts]


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def longest_per_item(items: TestItems, places: np.ndarray, found: np.ndarray, row_ends: np.ndarray,
                     at_once: int = JOINED_AT_ONCE) -> np.ndarray:
    """Document, item, first place and length of the longest verbatim match of each document and item.

    ``places`` are the places in the shard at which the distinct windows ``found`` occur.
    """
    line = np.argsort(places, kind="stable")
    places, found = places[line], found[line]
    pairs = np.diff(items.cuts)[found]
    # All windows of a place belong to one part.
    last = np.searchsorted(places, places, "right") - 1
    part = np.cumsum(pairs)[last] // at_once
    best = np.empty((4, 0), dtype=np.int64)
    # Matches that reach the end of a part: test word, place, and the windows before it in the same match.
    open_ = np.empty((3, 0), dtype=np.int64)
    for a, b in zip(*(lambda x: (x, np.append(x[1:], len(part))))(np.unique(part, return_index=True)[1])):
        test = items.places[ranges(items.cuts[found[a:b]], pairs[a:b])].astype(np.int64)
        place = np.repeat(places[a:b], pairs[a:b])
        test, place, before = np.concatenate((open_, [test, place, np.zeros_like(test)]), axis=1)
        # Windows of one item that match at successive places are parts of one longer match.
        line = np.lexsort((test, place - test))
        test, place, before = test[line], place[line], before[line]
        new = np.ones(len(test), dtype=bool)
        new[1:] = (np.diff(test) != 1) | (np.diff(place) != 1) | (np.diff(items.item[test]) != 0)
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], len(test)) - 1
        more = end - begin + before[begin]
        start = place[begin] - before[begin]
        reach = place[end] == places[b - 1]
        open_ = np.array([test[end][reach], place[end][reach], more[reach]])
        best = np.concatenate((best, [np.searchsorted(row_ends, start, "left"), items.item[test[begin]], start,
                                      more + items.needed[test[begin]]]), axis=1)
        best = best[:, np.lexsort((best[2], -best[3], best[1], best[0]))]
        best = best[:, np.concatenate(([True], (np.diff(best[:2]) != 0).any(axis=0)))]
    return best


def scan_shard(items: TestItems, texts: pa.Array, with_matches: bool = True) -> dict[str, np.ndarray]:
    """Matches in one shard: words and hit words of each document and, if wanted, the longest
    verbatim match of each document and item: both, its first word in the document and its length."""
    hashes, firsts = textbytes.words_of(texts)
    rows = np.repeat(np.arange(len(texts)), np.diff(firsts))
    # A word's rank is its own number in the shard; an end mark after each text keeps
    # matches within a document.
    order, first = textbytes.ordered_groups(hashes)
    distinct = hashes[order[first]]
    rank = np.empty(len(hashes), dtype=np.int64)
    rank[order] = np.cumsum(first) + 1
    marked = np.ones(len(hashes) + len(texts), dtype=np.int64)
    at = np.arange(len(hashes)) + rows
    marked[at] = rank
    sa, padded = suffix_array(marked, items.window)
    known = np.zeros(len(items.vocabulary), dtype=np.uint64)
    if len(distinct):
        near = np.minimum(np.searchsorted(distinct, items.vocabulary), len(distinct) - 1)
        known = np.where(distinct[near] == items.vocabulary, near + 2, 0).astype(np.uint64)
    starts, sizes = items.windows()
    length, low, high = longest_matches(sa, padded, known[items.words], starts, sizes)
    # Distinct windows of one size share no place, so a place is listed once for each size at most.
    whole = np.flatnonzero(length == sizes)
    spans = high[whole] - low[whole]
    found, places = np.repeat(whole, spans), sa[ranges(low[whole], spans)]
    row_ends = firsts[1:] + np.arange(len(texts))
    word = places - np.searchsorted(row_ends, places, "left")
    cover = np.zeros(len(hashes) + 1, dtype=np.int64)
    np.add.at(cover, word, 1)
    np.add.at(cover, word + sizes[found], -1)
    hit = np.concatenate(([0], np.cumsum(np.cumsum(cover[:-1]) > 0)))
    out = {"words": np.diff(firsts), "hits": hit[firsts[1:]] - hit[firsts[:-1]]}
    if with_matches:
        doc, item, start, size = longest_per_item(items, places, found, row_ends)
        out |= {"doc": doc, "item": item, "word": start - doc - firsts[:-1][doc], "length": size}
    return out


def load_items(tests: DataFrame, window: int, max_bytes: int = MAX_TEST_BYTES) -> TestItems:
    """Fetch the test items after checking their size; ``tests`` has item_id and text."""
    size = tests.agg(F.sum(F.length(F.col("text").cast("binary")) + 16)).first()[0] or 0
    if size > max_bytes:
        raise ValueError(f"test items hold {size} bytes, more than {max_bytes}: pass them in several calls")
    rows = tests.select("item_id", "text").collect()
    return TestItems([r[0] for r in rows], [r[1] for r in rows], window)


def find_contamination(docs: DataFrame, tests: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document, how much of it repeats test items word for word.

    Words are lower-cased runs of ASCII letters, digits and non-ASCII characters. A window
    is ``window`` consecutive words of an item, or a whole shorter item. Returns doc_id,
    n_words, n_hit (words inside any occurrence), n_items, items_sha256 (of the sorted,
    comma-joined item ids), contaminated, and longest_match (words) with match_start (its
    first word, from 0) and match_item.
    Null and wordless texts have no words and no hits; wordless items match nothing.
    Repeated rows are judged alike. Without items, every document is clean.
    """
    items = docs.sparkSession.sparkContext.broadcast(load_items(tests, window))

    def judge(batches):
        known = items.value
        for batch in textbytes.slices(batches):
            found = scan_shard(known, batch.column("text"))
            names = [[] for _ in range(batch.num_rows)]
            for doc, item in zip(found["doc"].tolist(), found["item"].tolist()):
                names[doc].append(known.ids[item])
            longest = np.lexsort((found["item"], found["word"], -found["length"], found["doc"]))
            docs_hit, at = np.unique(found["doc"][longest], return_index=True)
            best = dict(zip(docs_hit.tolist(), longest[at].tolist()))
            pick = lambda name: pa.array([int(found[name][best[i]]) if i in best else None
                                          for i in range(batch.num_rows)], pa.int64())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(found["words"], pa.int64()), pa.array(found["hits"], pa.int64()),
                pa.array([len(set(x)) for x in names], pa.int64()),
                pa.array([hashlib.sha256(",".join(sorted(set(x))).encode()).hexdigest() for x in names]),
                pa.array(found["hits"] > 0),
                pick("length"), pick("word"),
                pa.array([known.ids[found["item"][best[i]]] if i in best else None
                          for i in range(batch.num_rows)], pa.string()),
            ], names=["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated",
                      "longest_match", "match_start", "match_item"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        judge, f"doc_id {kind}, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
               "contaminated boolean, longest_match bigint, match_start bigint, match_item string")


def remove_contaminated(docs: DataFrame, tests: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Documents without any window of a test item, with all their columns, in one pass."""
    items = docs.sparkSession.sparkContext.broadcast(load_items(tests, window))

    def keep(batches):
        for batch in textbytes.slices(batches):
            yield batch.filter(pa.array(scan_shard(items.value, batch.column("text"), False)["hits"] == 0))

    return docs.mapInArrow(keep, docs.schema)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents against all benchmark items."""
    return find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
