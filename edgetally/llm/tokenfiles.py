"""Token-id files compressed with Re-Pair grammars that can be read at any place.

Documents are encoded in order and packed into blocks of about a million ids. In each
block, frequent pairs of neighbouring symbols are replaced by new symbols, again and
again (Larsson and Moffat's Re-Pair, with all frequent pairs of a round replaced
together). A block is one row of a Parquet file: the remaining symbols, the rules and
each rule's expanded length, so that a reader finds any id by summing lengths and
expands only the symbols it needs.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgetally.llm import textbytes
from edgetally.session import shared_dir
from edgetally.sources.tables import read_table

END_ID = 1
BLOCK_IDS = 1 << 20
TOKENIZER = "word_bpe_49k.json"
KNOWN_UNITS = 1 << 20
ENCODED_AT_ONCE = 4096

BLANK, LETTER, MARK, OTHER = range(4)
#: What each byte is by itself: blank, ASCII letter, ASCII mark other than the apostrophe, or anything else.
BYTE_KINDS = np.full(256, OTHER, dtype=np.uint8)
BYTE_KINDS[[10, 32]] = BLANK
BYTE_KINDS[65:91] = BYTE_KINDS[97:123] = LETTER
BYTE_KINDS[33:48] = BYTE_KINDS[58:65] = BYTE_KINDS[91:97] = BYTE_KINDS[123:127] = MARK
BYTE_KINDS[39] = OTHER

BLOCK_SCHEMA = ("part int, block int, part_start bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, "
                "base int, width int, rules binary, rule_lengths binary, symbols binary")


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, remembering what it has seen.

    Such a tokenizer gives a text the ids of its space-separated pieces in turn, so each
    distinct piece needs encoding once. If the tokenizer also lower-cases and parts letters
    from marks, pieces of ASCII marks and Latin letters are cut into runs of either, so that
    "Word" and "(word)," share an entry.

    Units are told apart by 64-bit hashes, and only new ones become Python strings. When
    more than ``limit`` are known, the half that was found in the fewest slices is forgotten.
    """

    def __init__(self, path: str, limit: int = KNOWN_UNITS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks already use all cores.
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer, self.limit = Tokenizer.from_file(path), limit
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.base = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.kinds = BYTE_KINDS.copy()
        steps = f"{self.tokenizer.normalizer} {self.tokenizer.pre_tokenizer}"
        special = [t.content.encode()[0] for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.by_runs = ("Lowercase" in steps and r"[\p{L}]+" in steps
                        and not (BYTE_KINDS[special] == LETTER).any())
        if self.by_runs:
            self.kinds[special] = OTHER
            self.letters = Tokenizer(self.tokenizer.model)
            self.letters.pre_tokenizer = pre_tokenizers.Sequence([
                pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
            suffix = self.tokenizer.model.end_of_word_suffix
            self.closing = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
            self.closing[[i for t, i in vocabulary.items() if suffix and t.endswith(suffix)]] = True
        else:
            self.kinds[self.kinds != BLANK] = OTHER
        self.hashes = np.empty(0, dtype=np.uint64)
        self.starts = self.sizes = self.uses = np.empty(0, dtype=np.int64)
        self.ids = np.empty(0, dtype=np.uint32)

    def units(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The texts' bytes with plain letters in lower case, the start, end and kind of each unit,
        and each text's offset."""
        data, offsets = textbytes.flat_bytes(column)
        kinds, shown = self.kinds[data], data
        if self.by_runs:
            shown = textbytes.LOWER[data]
            # Latin letters of two bytes: the lead byte is C3, 97 and B7 are signs, capitals end before 9F.
            lead = np.flatnonzero(data == 0xC3)
            second = data[lead + 1]
            letter = (second != 0x97) & (second != 0xB7)
            kinds[lead[letter]] = kinds[lead[letter] + 1] = LETTER
            shown[lead[letter & (second < 0x9F)] + 1] += 32
            # A piece that holds anything else stays whole and as it is.
            first, last = runs(kinds != BLANK, offsets)
            others = np.concatenate(([0], np.cumsum(kinds == OTHER, dtype=np.int32)))
            whole = others[last] > others[first]
            edge = np.zeros(len(data) + 1, dtype=np.int8)
            edge[first[whole]] += 1
            edge[last[whole]] -= 1
            whole = np.cumsum(edge[:-1], dtype=np.int8) > 0
            kinds[whole], shown[whole] = OTHER, data[whole]
        starts, ends = runs(kinds, offsets)
        return shown, starts, ends, kinds[starts], offsets

    def encode_units(self, units: list[str], letters: bool) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the units in turn, and how many each has."""
        if letters:
            # Words joined by spaces are parted again by the tokens that can only close a word.
            joined = [" ".join(units[i:i + ENCODED_AT_ONCE]) for i in range(0, len(units), ENCODED_AT_ONCE)]
            ids = np.concatenate([np.array(e.ids, dtype=np.uint32)
                                  for e in self.letters.encode_batch_fast(joined, add_special_tokens=False)])
            ends = np.flatnonzero(self.closing[ids]) + 1
            if len(ends) == len(units):
                return ids, np.diff(ends, prepend=0)
        found = [e.ids for i in range(0, len(units), ENCODED_AT_ONCE) for e in
                 self.tokenizer.encode_batch_fast(units[i:i + ENCODED_AT_ONCE], add_special_tokens=False)]
        return np.array([x for ids in found for x in ids], dtype=np.uint32), np.array([len(x) for x in found])

    def learn(self, hashes: np.ndarray, units: list[str], letters: bool) -> None:
        """Add new units; ``hashes`` ascend."""
        if not units:
            return
        ids, sizes = self.encode_units(units, letters)
        at = np.searchsorted(self.hashes, hashes)
        self.starts = np.insert(self.starts, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.hashes, self.sizes = np.insert(self.hashes, at, hashes), np.insert(self.sizes, at, sizes)
        self.uses, self.ids = np.insert(self.uses, at, 0), np.concatenate((self.ids, ids))

    def forget(self) -> None:
        """Keep the half of the units that was found in most slices."""
        kept = np.sort(np.argsort(-self.uses, kind="stable")[:self.limit // 2])
        self.ids = self.ids_of(kept).flatten().to_numpy()
        self.hashes, self.sizes, self.uses = self.hashes[kept], self.sizes[kept], self.uses[kept] // 2
        self.starts = np.cumsum(self.sizes) - self.sizes

    def ids_of(self, known: np.ndarray) -> pa.ListArray:
        """The ids of each of some known units."""
        sizes = self.sizes[known]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[known] - ends + sizes, sizes)
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(self.ids[at]))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        shown, starts, ends, kinds, offsets = self.units(texts)
        hashes = textbytes.word_hashes(shown, starts, ends)
        order, first = textbytes.ordered_groups(hashes)
        head = order[first]
        distinct = hashes[head]
        if len(self.hashes) > self.limit:
            self.forget()
        near = np.minimum(np.searchsorted(self.hashes, distinct), len(self.hashes) - 1)
        new = self.hashes[near] != distinct if len(self.hashes) else np.ones(len(distinct), dtype=bool)
        data = shown.tobytes()
        for letters in (True, False):
            some = head[new & ((kinds[head] == LETTER) == letters)]
            self.learn(hashes[some], [data[a:b].decode() for a, b in zip(starts[some].tolist(), ends[some].tolist())],
                       letters)
        known = np.searchsorted(self.hashes, distinct)
        self.uses[known] += 1
        group = np.empty(len(order), dtype=np.int64)
        group[order] = np.cumsum(first) - 1
        ids = self.ids_of(known).take(pa.array(group)).flatten().to_numpy()
        until = np.append(0, np.cumsum(self.sizes[known][group]))
        return np.split(ids, until[np.searchsorted(starts, offsets[1:-1])])


def runs(kinds: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs of one kind other than blank that stay within one text."""
    change = np.ones(len(kinds) + 1, dtype=bool)
    change[1:-1] = kinds[1:] != kinds[:-1]
    change[offsets] = True
    bounds = np.flatnonzero(change)
    starts, ends = bounds[:-1], bounds[1:]
    inside = kinds[starts] != BLANK
    return starts[inside], ends[inside]


_encoders: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """One encoder for each Python worker and tokenizer file."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def compress(ids: np.ndarray, base: int, least: int = 8, rounds: int = 6,
             max_rules: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols, rules (a pair of symbols for base, base + 1, ...) and their expanded lengths.

    A pair needs ``least`` occurrences to become a rule. By default there are as many rules
    as symbols of two bytes allow, if the ids themselves fit two bytes.
    """
    if max_rules is None:
        max_rules = 65536 - base if base < 60000 else 1 << 20
    seq, rules, lengths = ids.astype(np.uint32), [], np.ones(base, dtype=np.int64)
    made = 0
    bits = max(8, min(20, int(len(ids)).bit_length()))
    for _ in range(rounds):
        if len(seq) < 2 or made >= max_rules:
            break
        pairs = (seq[:-1].astype(np.uint64) << np.uint64(32)) | seq[1:]
        slot = ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).astype(np.int64)
        count = np.bincount(slot, minlength=1 << bits)
        often = np.flatnonzero(count >= least)
        if len(often) > max_rules - made:
            often = often[np.argsort(-count[often], kind="stable")[:max_rules - made]]
        name = np.full(1 << bits, -1, dtype=np.int32)
        name[often] = np.arange(len(often))
        # Of different pairs in one slot, the last is chosen.
        at = np.flatnonzero(name[slot] >= 0)
        holder, frequent, held = np.zeros(1 << bits, dtype=np.uint64), pairs[at], slot[at]
        holder[held] = frequent
        at = at[holder[held] == frequent]
        # Of pairs that overlap, take every other one from the left.
        if not len(at):
            break
        starts = np.concatenate(([True], np.diff(at) > 1))
        run = np.maximum.accumulate(np.where(starts, np.arange(len(at)), 0))
        at = at[(np.arange(len(at)) - run) % 2 == 0]
        found = name[slot[at]]
        used = np.flatnonzero(np.bincount(found, minlength=len(often)))
        number = np.searchsorted(used, np.arange(len(often)))[found]
        if len(at) < least * len(used) // 4 or len(at) < len(seq) // 100:
            break
        pair = holder[often[used]]
        new = np.stack(((pair >> np.uint64(32)).astype(np.uint32), pair.astype(np.uint32)), axis=1)
        rules.append(new)
        lengths = np.concatenate((lengths, lengths[new[:, 0]] + lengths[new[:, 1]]))
        seq[at] = (base + made + number).astype(np.uint32)
        stay = np.ones(len(seq), dtype=bool)
        stay[at + 1] = False
        seq = seq[stay]
        made += len(used)
    return seq, np.concatenate(rules) if rules else np.empty((0, 2), np.uint32), lengths[base:]


def expand(symbols: np.ndarray, rules: np.ndarray, base: int) -> np.ndarray:
    """The ids that symbols stand for."""
    while (compound := symbols >= base).any():
        places = np.cumsum(1 + compound) - 1 - compound
        out = np.empty(places[-1] + 1 + compound[-1], dtype=np.uint32)
        out[places] = symbols
        pairs = rules[symbols[compound] - base]
        out[places[compound]], out[places[compound] + 1] = pairs[:, 0], pairs[:, 1]
        symbols = out
    return symbols.astype(np.uint32)


class Block:
    """A reader of one block; ``ids(start, stop)`` expands only what the range touches."""

    def __init__(self, row: dict):
        self.base = row["base"]
        self.symbols = np.frombuffer(row["symbols"], dtype=f"<u{row['width']}").astype(np.uint32)
        self.rules = np.frombuffer(row["rules"], dtype="<u4").reshape(-1, 2)
        lengths = np.concatenate((np.ones(self.base, np.int64), np.frombuffer(row["rule_lengths"], dtype="<u4")))
        self.ends = np.cumsum(lengths[self.symbols])

    def ids(self, start: int, stop: int) -> np.ndarray:
        if stop <= start:
            return np.empty(0, dtype=np.uint32)
        first, last = np.searchsorted(self.ends, [start, stop - 1], "right")
        skipped = start - (self.ends[first - 1] if first else 0)
        return expand(self.symbols[first:last + 1], self.rules, self.base)[skipped:skipped + stop - start]


def encode_blocks(docs: DataFrame, order: list[str | Column], tokenizer: str | None = None,
                  end_id: int = END_ID, block_ids: int = BLOCK_IDS) -> DataFrame:
    """Documents in the given order as blocks of compressed ids, each text followed by ``end_id``.

    ``tokenizer`` is the path of a tokenizer file on every worker that drops white space; by
    default the word tokenizer in the folder TOKENIZER_DIR. A null text counts as empty. A
    document is never split, so a block holds at least one.
    """

    def pack(batches):
        words = encoder(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
        part, number, before = TaskContext.get().partitionId(), 0, 0
        names, held, size = [], [], 0

        def block():
            nonlocal number, before, names, held, size
            ids = np.concatenate(held)
            symbols, rules, lengths = compress(ids, words.base)
            width = 2 if words.base + len(rules) <= 65536 else 4
            row = {"part": part, "block": number, "part_start": before, "n_ids": len(ids), "doc_ids": names,
                   "lengths": [len(x) for x in held], "base": words.base, "width": width,
                   "rules": rules.astype("<u4").tobytes(), "rule_lengths": lengths.astype("<u4").tobytes(),
                   "symbols": symbols.astype(f"<u{width}").tobytes()}
            number, before, names, held, size = number + 1, before + len(ids), [], [], 0
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in textbytes.slices(batches):
            for name, ids in zip(batch.column("doc_id").to_pylist(), words.encode(batch.column("text"))):
                names.append(name)
                held.append(np.append(ids, np.uint32(end_id)))
                size += len(ids) + 1
                if size >= block_ids:
                    yield block()
        if held:
            yield block()

    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("part_start", pa.int64()), ("n_ids", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("base", pa.int32()),
                        ("width", pa.int32()), ("rules", pa.binary()), ("rule_lengths", pa.binary()),
                        ("symbols", pa.binary())])
    keys = [F.col(c) if isinstance(c, str) else c for c in order]
    names = [f"_order{i}" for i in range(len(keys))]
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        *[k.alias(n) for k, n in zip(keys, names)])
            .repartitionByRange(*names).sortWithinPartitions(*names)
            .select("doc_id", "text").mapInArrow(pack, BLOCK_SCHEMA))


def file_order(docs: DataFrame) -> list[Column]:
    """The order in which a table read from Parquet was written: by file number, then by row.

    A table that does not come straight from files is ordered by doc_id.
    """
    try:
        docs.select("_metadata.file_name", "_metadata.row_index")
    except AnalysisException:
        return [F.col("doc_id")]
    name = F.col("_metadata.file_name")
    return [F.regexp_extract(name, r"part-(\d+)", 1).try_cast("int"), name, F.col("_metadata.row_index")]


def write_token_files(docs: DataFrame, path: str, order: list[str | Column] | None = None,
                      tokenizer: str | None = None) -> None:
    """Write the documents' ids, in ascending doc_id order unless another is given.

    Rows without a doc_id come first. Rows that share one each count as a document and follow
    each other in the order of a hash of their texts, so that every run writes the same ids.
    """
    encode_blocks(docs, order or ["doc_id", F.xxhash64("text")], tokenizer).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents from token files: doc_id, start (ids of all documents before it), n_tokens,
    ids_crc32 (of the ids as little-endian 32-bit integers) and, if wanted, the ids."""

    def unpack(batches):
        for batch in batches:
            for row in batch.to_pylist():
                block, ends = Block(row), np.cumsum(row["lengths"])
                ids = block.ids(0, row["n_ids"]).astype("<u4")
                own = np.split(ids, ends[:-1])
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array([row["part"]] * len(own), pa.int32()),
                    pa.array(row["part_start"] + ends - row["lengths"], pa.int64()),
                    pa.array(row["lengths"], pa.int64()), pa.array([zlib.crc32(x) for x in own], pa.int64()),
                    *[pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids.view(np.int32)))
                      for _ in range(with_ids)]],
                    names=["doc_id", "part", "at", "n_tokens", "ids_crc32"] + ["ids"] * with_ids)

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    found = blocks.mapInArrow(unpack, "doc_id bigint, part int, at bigint, n_tokens bigint, ids_crc32 bigint"
                              + ", ids array<int>" * with_ids)
    return found.join(parts, "part").select("doc_id", (F.col("at") + F.col("before")).alias("start"),
                                            "n_tokens", "ids_crc32", *["ids"] * with_ids)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents into token files in the shared folder and read them back."""
    path = shared_dir(spark, "tokens")
    write_token_files(read_table(spark, tables_dir, "documents"), path)
    return read_token_files(spark, path, with_ids=False)
