"""Whole Arrow text columns as flat UTF-8 bytes, and words as 64-bit hashes.

Functions here work on one bounded slice of documents at a time with numpy, so a
task's memory does not depend on how many rows its partition holds. A null text
counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
#: Bytes of words that are hashed together.
GROUP_BYTES = 32 << 10

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

WORD_BYTES = np.zeros(256, dtype=bool)
WORD_BYTES[48:58] = WORD_BYTES[97:123] = WORD_BYTES[128:] = True


def slices(batches: Iterable[pa.RecordBatch], text: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, one row at least."""
    for batch in batches:
        start = 0
        ends = np.cumsum(byte_lengths(batch.column(text)))
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def byte_lengths(column: pa.Array) -> np.ndarray:
    import pyarrow.compute as pc

    return pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts joined as bytes, and the offsets of each text (one more than rows)."""
    lengths = byte_lengths(column)
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    if column.null_count:
        import pyarrow.compute as pc

        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    marks = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    if offsets[-1] == 0:
        return np.empty(0, dtype=np.uint8), offsets
    first = int(marks[column.offset])
    return np.frombuffer(column.buffers()[2], dtype=np.uint8)[first:first + offsets[-1]], offsets


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (an invertible mixing function)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
PLACE_VALUES = mix(np.arange(1000, 1000 + 4096, dtype=np.uint64)) | np.uint64(1)


def word_spans(data: np.ndarray, offsets: np.ndarray,
               members: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of maximal runs of member bytes that stay within one text."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = members[data]
    starts = inside[1:-1] & ~inside[:-2]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = inside[1:-1][edges]
    ends = inside[1:-1] & ~inside[2:]
    ends[edges - 1] = inside[1:-1][edges - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word: byte values weighted by their place in the word.

    Words are taken in groups of some kilobytes, so that what is worked on stays in the
    processor's cache and memory does not grow with the text.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    lengths = ends - starts
    run = np.cumsum(lengths)
    first = 0
    while first < len(starts):
        before = run[first] - lengths[first]
        stop = max(first + 1, int(np.searchsorted(run, before + GROUP_BYTES, "right")))
        own = run[first:stop] - lengths[first:stop] - before
        place = np.arange(run[stop - 1] - before) - np.repeat(own, lengths[first:stop])
        source = place + np.repeat(starts[first:stop], lengths[first:stop])
        far = place >= len(PLACE_VALUES)
        if far.any():
            weight = PLACE_VALUES[np.where(far, 0, place)]
            weight[far] = mix(place[far] + 1000) | np.uint64(1)
        else:
            weight = PLACE_VALUES[place]
        out[first:stop] = np.add.reduceat(BYTE_VALUES[data[source]] * weight, own)
        first = stop
    return mix(out)


def words_of(column: pa.Array, members: np.ndarray = WORD_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every lower-cased word, and where each text's words start (rows + 1)."""
    data, offsets = flat_bytes(column)
    data = LOWER[data]
    starts, ends = word_spans(data, offsets, members)
    return word_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def ordered_groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions sorted by key, and flags of the first position of each distinct key.

    Sorts key and position packed into one integer, which is several times faster
    than an indirect sort. Keys must be well mixed; equal upper bits of different
    keys are told apart afterwards by a stable sort of the few that clash.
    """
    n = len(keys)
    if not n:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=bool)
    bits = np.uint64(max(1, int(n - 1).bit_length()))
    low = (np.uint64(1) << bits) - np.uint64(1)
    packed = np.sort((keys & ~low) | np.arange(n, dtype=np.uint64))
    order = (packed & low).astype(np.int64)
    ranked = keys[order]
    same_top = (packed[1:] & ~low) == (packed[:-1] & ~low)
    if (same_top & (ranked[1:] != ranked[:-1])).any():
        order = np.argsort(keys, kind="stable")
        ranked = keys[order]
    first = np.ones(n, dtype=bool)
    first[1:] = ranked[1:] != ranked[:-1]
    return order, first
