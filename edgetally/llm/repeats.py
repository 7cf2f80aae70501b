"""Remove long passages that already occur earlier in the collection.

A byte goes if a 100-byte string that covers it also starts earlier. Every such string
holds an anchor: its 16-byte gram with the least hash. Equal strings have equal anchors at
equal places, so only the surroundings of anchors that occur more than once can repeat.
These surroundings are brought together by anchor and compared column by column: in each
round every one of them takes in its next symbol and lets its oldest go, and equal strings
are found by sorting. Building the whole collection's transform in this way would take as
many rounds as the longest text has bytes; here there are 85 whatever the texts' length.

An anchor in very many places, such as one in a header that a third of all documents carry,
would bring too much into one task. Its 100-byte strings are spread over all tasks by their
own hashes instead, and the first place of each is found there.

All comparisons use 64-bit hashes of the 100 bytes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.llm import textbytes
from edgetally.sources.tables import read_table

LENGTH = 100
GRAM = 16
REACH = LENGTH - GRAM
CONTEXT = REACH + LENGTH
SLICE = 2 << 20
FILTER_BITS = 28
PIECES = 64
HOT_PLACES = 100_000
HOT_BITS = 16
FIRST_ID = -(1 << 63)


def sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or largest of every ``width`` neighbours, from running extremes of blocks."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    blocks = np.concatenate((values, np.full(-len(values) % width, values[-1]))).reshape(-1, width)
    ahead = best.accumulate(blocks, axis=1).ravel()
    back = best.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(back[:n], ahead[width - 1:width - 1 + n])


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 16 bytes from every place, by doubling."""
    total, width = textbytes.BYTE_VALUES[data], 1
    while width < GRAM:
        total = total[:-width] * textbytes.PLACE_VALUES[width] + total[width:]
        width *= 2
    return textbytes.mix(total)


class Anchors:
    """Anchors of a slice of texts: ``at``, and ``first`` and ``last`` start of the strings each decides.

    A string is decided by the least of its grams, the leftmost if several are equal.
    ``grams`` has the hashes of all places, ``row`` the text of each anchor.
    """

    def __init__(self, column: pa.Array):
        self.data, self.offsets = textbytes.flat_bytes(column)
        self.at = self.row = self.first = self.last = np.empty(0, np.int64)
        self.grams = np.empty(0, np.uint64)
        if len(self.data) < LENGTH:
            return
        self.grams = gram_hashes(self.data)
        least = sliding(np.minimum, self.grams, REACH + 1)
        around = np.concatenate((np.zeros(REACH, np.uint64), least, np.zeros(REACH, np.uint64)))
        at = np.flatnonzero(sliding(np.maximum, around, REACH + 1) == self.grams)
        # Strings in a row with the same least gram belong to one anchor, or to equal ones in a row.
        new = np.concatenate(([True], self.grams[at[1:]] != self.grams[at[:-1]]))
        run = np.cumsum(new) - 1
        starts = np.concatenate(([0], np.flatnonzero(least[1:] != least[:-1]) + 1))
        stops = np.append(starts[1:], len(least)) - 1
        before = np.where(new, -1, np.concatenate(([-1], at[:-1])))
        row = np.searchsorted(self.offsets, at, "right") - 1
        first = np.maximum(np.maximum(starts[run], before + 1), self.offsets[row])
        last = np.minimum(np.minimum(stops[run], at), self.offsets[row + 1] - LENGTH)
        own = first <= last
        self.at, self.row, self.first, self.last = at[own], row[own], first[own], last[own]


def filter_slots(grams: np.ndarray, bits: int) -> np.ndarray:
    """Anchors are the least of many hashes, so their bits are spread anew."""
    return textbytes.mix(grams) >> np.uint64(64 - bits)


def has_bit(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (table[slots >> np.uint64(3)] >> (np.uint64(7) - (slots & np.uint64(7))).astype(np.uint8)) & 1 == 1


def repeated_anchors(docs: DataFrame, bits: int = FILTER_BITS, hot: int = HOT_PLACES) -> tuple[np.ndarray, np.ndarray]:
    """A bit for each hash slot, set if two anchors or more fall into it, and a bit for each
    range of slots, set if one of them has more than ``hot``.

    The sizes are fixed, so both can be sent to every task. On larger collections more slots
    are shared by chance: more surroundings are then compared, and results stay the same.
    """
    inner = bits - (PIECES - 1).bit_length()
    coarse = min(inner, HOT_BITS)

    def number(batches):
        for batch in textbytes.slices(batches, limit=SLICE):
            found = Anchors(batch.column("text"))
            slots = np.sort(filter_slots(found.grams[found.at], bits)).astype(np.uint32)
            cuts = np.searchsorted(slots, np.arange(1, PIECES, dtype=np.uint32) << np.uint32(inner))
            parts = [(i, (p & np.uint32((1 << inner) - 1)).tobytes()) for i, p in enumerate(np.split(slots, cuts)) if len(p)]
            yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in parts], pa.int32()),
                                              pa.array([p for _, p in parts], pa.binary())], names=["piece", "slots"])

    def count(batches):
        places: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, packed in zip(*(c.to_pylist() for c in batch.columns)):
                if piece not in places:
                    places[piece] = np.zeros(1 << inner, dtype=np.uint32)
                slots = np.frombuffer(packed, dtype=np.uint32)
                first = np.flatnonzero(np.concatenate(([True], slots[1:] != slots[:-1])))
                seen = places[piece][slots[first]].astype(np.int64) + np.diff(first, append=len(slots))
                places[piece][slots[first]] = np.minimum(seen, hot + 2)
        for piece, n in places.items():
            many = (n > hot).reshape(1 << coarse, -1).any(axis=1)
            yield pa.RecordBatch.from_arrays([pa.array([piece], pa.int32()), pa.array([np.packbits(n > 1).tobytes()]),
                                              pa.array([np.packbits(many).tobytes()])], names=["piece", "slots", "hot"])

    merged = (docs.select("text").mapInArrow(number, "piece int, slots binary")
              .repartition(PIECES, "piece").mapInArrow(count, "piece int, slots binary, hot binary").collect())
    again, many = (np.zeros((PIECES, (1 << size) // 8), dtype=np.uint8) for size in (inner, coarse))
    for r in merged:
        again[r["piece"]], many[r["piece"]] = (np.frombuffer(r[c], dtype=np.uint8) for c in ("slots", "hot"))
    return again.ravel(), many.ravel()


def later_places(order: np.ndarray, first: np.ndarray, ids: np.ndarray, rows: np.ndarray,
                 at: np.ndarray) -> np.ndarray:
    """Those of equal strings that also start earlier: in a smaller id, or earlier in the same row.

    ``order`` has equal strings together, by id, row and place; ``first`` marks where each begins.
    """
    if not len(order):
        return order
    number = np.arange(len(order))
    own = first.copy()
    own[1:] |= (ids[order[1:]] != ids[order[:-1]]) | (rows[order[1:]] != rows[order[:-1]])
    head, start = (order[np.maximum.accumulate(np.where(x, number, 0))] for x in (first, own))
    return order[(ids[order] != ids[head]) | (at[order] != at[start])]


def joined(rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of each row with those that overlap or touch made one."""
    order = np.lexsort((starts, rows))
    rows, starts, ends = rows[order], starts[order], ends[order]
    if not len(rows):
        return rows, starts, ends
    # Ends are compared within a row only: rows are set apart by more than any text's length.
    apart = rows * (int(ends.max()) + 2)
    reach = np.maximum.accumulate(ends + apart)
    first = np.concatenate(([True], (starts + apart)[1:] > reach[:-1]))
    last = np.append(np.flatnonzero(first)[1:], len(rows)) - 1
    return rows[first], starts[first], (reach - apart)[last]


SURROUNDINGS = pa.schema([("gram", pa.int64()), ("id", pa.int64()), ("row", pa.int64()), ("at", pa.int64()),
                          ("left", pa.int16()), ("right", pa.int16()), ("context", pa.binary()), ("end", pa.int64())])


def batch_of(gram: np.ndarray, *columns) -> pa.RecordBatch:
    """Rows of ``SURROUNDINGS``; a missing column is null."""
    return pa.RecordBatch.from_arrays([
        pa.nulls(len(gram), kind.type) if c is None else c if isinstance(c, pa.Array) else pa.array(c.astype(kind.type.to_pandas_dtype()))
        for c, kind in zip((gram.view(np.int64), *columns), SURROUNDINGS)], schema=SURROUNDINGS)


def string_hashes(grams: np.ndarray, first: np.ndarray, size: np.ndarray | int, longest: int) -> np.ndarray:
    """Hashes of strings of up to ``longest`` bytes from the hashes of the grams that cover them."""
    key = np.zeros(len(first), dtype=np.uint64) + np.asarray(size, dtype=np.uint64)
    for shift in range(0, longest, GRAM):
        key = textbytes.mix(key * np.uint64(0x9E3779B97F4A7C15) + grams[first + np.minimum(shift, size - GRAM)])
    return key


def surroundings(docs: DataFrame, bits: int, hot: int) -> DataFrame:
    """What surrounds each repeated anchor, each string of a hot anchor (without a context), and
    the spans already known to repeat (with an end).

    Equal surroundings within a slice are told apart here: only the first is passed on, and
    the others come out as repeated spans. Strings of hot anchors are treated alike.
    """
    filter_ = docs.sparkSession.sparkContext.broadcast(repeated_anchors(docs, bits, hot))
    range_bits = np.uint64(max(0, bits - (PIECES - 1).bit_length() - HOT_BITS))

    def gather(batches):
        known, many = filter_.value
        for batch in textbytes.slices(batches, limit=SLICE):
            ids, texts = batch.column("id").to_numpy(), batch.column("row").to_numpy()
            found = Anchors(batch.column("text"))
            grams, slot = found.grams, filter_slots(found.grams[found.at], bits)
            often = has_bit(known, slot)
            at, row, first, last, slot = (x[often] for x in (found.at, found.row, found.first, found.last, slot))
            place = at - found.offsets[row]
            # Order by document and place, so that the first of equal surroundings is the earliest.
            order = np.lexsort((place, texts[row], ids[row]))
            at, row, place, first, last, slot = (x[order] for x in (at, row, place, first, last, slot))
            left, right = at - first, last - at + REACH
            size = left + GRAM + right
            key = textbytes.mix(string_hashes(grams, first, size, CONTEXT) + left.astype(np.uint64))
            repeats = later_places(*textbytes.ordered_groups(key), ids[row], texts[row], place)
            yield spans_of(ids, texts, row[repeats], (place - left)[repeats], (place - left + size)[repeats])
            ask = np.ones(len(at), dtype=bool)
            ask[repeats] = False
            crowd = has_bit(many, slot >> range_bits)
            # Each string of a hot anchor by itself.
            some = np.flatnonzero(ask & crowd)
            number = (last - first + 1)[some]
            each = np.repeat(some, number)
            step = np.arange(len(each)) - np.repeat(np.cumsum(number) - number, number)
            key, start = string_hashes(grams, first[each] + step, LENGTH, LENGTH), (place - left)[each] + step
            order, new = textbytes.ordered_groups(key)
            repeats = later_places(order, new, ids[row[each]], texts[row[each]], start)
            yield spans_of(ids, texts, row[each][repeats], start[repeats], start[repeats] + LENGTH)
            alone = np.ones(len(each), dtype=bool)
            alone[repeats] = False
            owner = row[each][alone]
            yield batch_of(key[alone], ids[owner], texts[owner], start[alone], None, None, None, None)
            ask &= ~crowd
            at, row, place, left, right = at[ask], row[ask], place[ask], left[ask], right[ask]
            padded = np.concatenate((np.zeros(REACH, np.uint8), found.data, np.zeros(REACH, np.uint8)))
            column = np.arange(CONTEXT)
            context = (np.lib.stride_tricks.sliding_window_view(padded, CONTEXT)[at] if len(at)
                       else np.empty((0, CONTEXT), np.uint8))
            context = context * ((column >= REACH - left[:, None]) & (column < REACH + GRAM + right[:, None]))
            binary = pa.BinaryArray.from_buffers(pa.binary(), len(at), [
                None, pa.py_buffer((np.arange(len(at) + 1) * CONTEXT).astype(np.int32)), pa.py_buffer(context.tobytes())])
            yield batch_of(grams[at], ids[row], texts[row], place, left, right, binary, None)

    def spans_of(ids, texts, rows, starts, ends):
        rows, starts, ends = joined(rows, starts, ends)
        return batch_of(textbytes.mix(rows * 31 + starts), ids[rows], texts[rows], starts, None, None, None, ends)

    return docs.mapInArrow(gather, "gram bigint, id bigint, row bigint, at bigint, left smallint, right smallint, "
                                   "context binary, end bigint")


def repeated_strings(ids: np.ndarray, rows: np.ndarray, at: np.ndarray, grams: np.ndarray, left: np.ndarray, right: np.ndarray,
                     context: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last column of each context (in order of document and place within an anchor)
    whose string also starts earlier; -1 where there is none."""
    first_hit, last_hit = np.full(len(ids), -1), np.full(len(ids), -1)
    base = textbytes.PLACE_VALUES[1]
    gone = np.uint64(pow(int(base), LENGTH, 1 << 64))
    columns = np.ascontiguousarray(context.T)
    window = np.zeros(len(ids), dtype=np.uint64)
    for column in range(CONTEXT):
        window = window * base + textbytes.BYTE_VALUES[columns[column]]
        start = column - LENGTH + 1
        if start < 0:
            continue
        if start:
            window -= gone * textbytes.BYTE_VALUES[columns[start - 1]]
        inside = np.flatnonzero((REACH - start <= left) & (start <= right))
        order, first = textbytes.ordered_groups(textbytes.mix(window[inside] ^ grams[inside]))
        again = later_places(inside[order], first, ids, rows, at)
        first_hit[again] = np.where(first_hit[again] < 0, start, first_hit[again])
        last_hit[again] = start
    return first_hit, last_hit


def repeated_spans(docs: DataFrame, bits: int = FILTER_BITS, hot: int = HOT_PLACES) -> DataFrame:
    """Spans of bytes covered by strings that also start earlier: id, row, start, end.

    ``docs`` has id, row (which tells apart texts of one id) and text. Spans of one document may
    overlap. The contexts of an anchor with up to ``hot`` places are compared in one task, which
    holds 184 bytes for each; strings of other anchors are looked at one after another.
    """
    result = pa.schema([("id", pa.int64()), ("row", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])

    def settle(table):
        ids, rows, at, grams, left, right = (
            table.column(c).to_numpy() for c in ("id", "row", "at", "gram", "left", "right"))
        context = np.frombuffer(b"".join(table.column("context").to_pylist()), np.uint8).reshape(-1, CONTEXT)
        first, last = repeated_strings(ids, rows, at, grams.view(np.uint64), left, right, context)
        hit = first >= 0
        start = at[hit] - REACH
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (
            ids[hit], rows[hit], start + first[hit], start + last[hit] + LENGTH)], schema=result)

    def compare(batches):
        held: list[pa.RecordBatch] = []
        # Where the latest string was first seen, and where it was first seen in the latest row.
        seen = np.empty((4, 0), dtype=np.int64)
        for batch in batches:
            plain = batch.column("context").is_null()
            known = batch.filter(pc.and_(plain, batch.column("end").is_valid()))
            yield pa.RecordBatch.from_arrays([known.column(c) for c in ("id", "row", "at", "end")], schema=result)
            strings = batch.filter(pc.and_(plain, batch.column("end").is_null()))
            if strings.num_rows:
                new = np.array([strings.column(c).to_numpy() for c in ("gram", "id", "row", "at")])
                grams, ids, rows, at = both = np.concatenate((seen, new), axis=1)
                first = np.concatenate(([True], grams[1:] != grams[:-1]))
                own = first | np.concatenate(([True], (ids[1:] != ids[:-1]) | (rows[1:] != rows[:-1])))
                again = later_places(np.arange(len(ids)), first, ids, rows, at)
                again = again[again >= seen.shape[1]]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                    ids[again], rows[again], at[again], at[again] + LENGTH)], schema=result)
                seen = both[:, [np.flatnonzero(first)[-1], np.flatnonzero(own)[-1]]]
            batch = batch.filter(batch.column("context").is_valid())
            if not batch.num_rows:
                continue
            grams = batch.column("gram").to_numpy()
            cut = int(np.searchsorted(grams, grams[-1]))
            # All rows of the last anchor wait for the next batch.
            if cut or held and held[-1].column("gram")[-1].as_py() != grams[0]:
                yield settle(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield settle(pa.Table.from_batches(held))

    return (surroundings(docs, bits, hot).repartition("gram").sortWithinPartitions("gram", "id", "row", "at")
            .mapInArrow(compare, "id bigint, row bigint, start bigint, end bigint"))


def remove_repeats(docs: DataFrame, with_text: bool = False, bits: int = FILTER_BITS,
                   hot: int = HOT_PLACES) -> DataFrame:
    """What is left of every document without the passages that already occur earlier.

    Earlier means a smaller doc_id, or the same document and an earlier start. Returns doc_id,
    n_bytes, n_removed, n_spans (runs of removed bytes), kept_sha256 and, if wanted, the kept
    bytes. A null text counts as empty. A null doc_id comes before all others. Rows that repeat a
    doc_id are documents of their own, none of them earlier: they do not remove each other.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(FIRST_ID)).alias("id"),
                       F.xxhash64("text").alias("row"), "text")
    found = repeated_spans(rows.select("id", "row", "text"), bits, hot).groupBy("id", "row").agg(
        F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def cut(batches):
        for batch in textbytes.slices(batches):
            data, offsets = textbytes.flat_bytes(batch.column("text"))
            out = []
            for i, (starts, ends) in enumerate(zip(batch.column("starts").to_pylist(), batch.column("ends").to_pylist())):
                text, place, kept = data[offsets[i]:offsets[i + 1]], 0, []
                _, begin, end = joined(*(np.array(x, dtype=np.int64) for x in ([0] * len(starts or ()), starts or (), ends or ())))
                for a, b in zip(begin, end):
                    kept.append(text[place:a])
                    place = b
                kept = b"".join(x.tobytes() for x in [*kept, text[place:]])
                out.append((len(text), len(text) - len(kept), len(begin), hashlib.sha256(kept).hexdigest(), kept))
            columns = list(zip(*out))[:4 + with_text]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"][:5 + with_text])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.join(found, ["id", "row"], "left").select("doc_id", "text", "starts", "ends").mapInArrow(
        cut, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
             + ", kept binary" * with_text)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages of 100 bytes or more that occur earlier."""
    return remove_repeats(read_table(spark, tables_dir, "documents"))
