"""Personal data in documents: plain patterns, and a semi-Markov conditional random field.

Patterns find well-formed addresses and numbers. They miss data that touches other data: a card
number followed by an address reads as one number too long. So what the patterns leave over is
cut into candidate segments of at most ``MAX_TOKENS`` tokens. Features of a whole segment (its
digits, groups, check sum, neighbours) score it as each kind, and dynamic programming picks the
segments and kinds that fit together best (Sarawagi and Cohen 2004).

The weights are learned by maximum likelihood from lines that are made up here and whose
personal data is therefore known; no text of the corpus is needed to train.
"""

from __future__ import annotations

import random
import re
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgetally.llm import textbytes
from edgetally.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
MAX_TOKENS = 24
#: Segments are scored for so many tokens at a time, which bounds the memory.
BLOCK_TOKENS = 200_000
TRAINING_LINES = 1200

LOCAL_PART = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
AT_DOMAIN = re.compile(rb"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(rb"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(rb"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")

#: Token kinds. Runs of letters and of digits are tokens; any other byte is one by itself.
END, LETTERS, DIGITS, SPACE, DOT, HYPHEN, PLUS, OPENING, CLOSING, AT, OTHER = range(11)
TOKEN = np.full(256, OTHER, dtype=np.int8)
TOKEN[65:91] = TOKEN[97:123] = TOKEN[128:] = LETTERS
TOKEN[48:58] = DIGITS
for _byte, _kind in zip(b"\n .-+()@", (END, SPACE, DOT, HYPHEN, PLUS, OPENING, CLOSING, AT)):
    TOKEN[_byte] = _kind

SEEDS = np.isin(np.arange(256), list(b"0123456789@"))
BLANKS = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


def passes_luhn(digits: bytes) -> bool:
    """Whether the last digit is the check sum of the others."""
    doubled = [d - 48 if i % 2 == 0 else sum(divmod(2 * (d - 48), 10)) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def match_patterns(text: bytes) -> list[tuple[int, int, int]]:
    """Well-formed personal data: start, kind and end, in bytes. Takes time in proportion to the text."""
    found, done, after = [], 0, 0
    for m in AT_DOMAIN.finditer(text):
        since = max(done, after)
        start = since + len(text[since:m.start()].rstrip(LOCAL_PART))
        after = m.start() + 1
        if start < m.start():
            found.append((start, 0, m.end()))
            done = m.end()
    for m in IP.finditer(text):
        if all(len(part) <= 3 and int(part or b"0") <= 255 for part in (p.lstrip(b"0") for p in m[0].split(b"."))):
            found.append((m.start(), 1, m.end()))
    for kind, pattern, least, most in ((2, CARD, 12, 19), (3, PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub(rb"[^0-9]", b"", m[0])
            if least <= len(digits) <= most and (kind == 3 or passes_luhn(digits)):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


class Tokens:
    """Tokens of some bytes; line breaks end a line, which no segment crosses."""

    def __init__(self, data: np.ndarray):
        kind = TOKEN[data]
        first = np.ones(len(data), dtype=bool)
        first[1:] = (kind[1:] != kind[:-1]) | (kind[1:] > DIGITS) | (kind[1:] == END)
        self.start = np.flatnonzero(first)
        self.end = np.append(self.start[1:], len(data)).astype(np.int64)
        self.kind = kind[self.start]
        self.length = np.where(self.kind == DIGITS, self.end - self.start, 0)
        # Check sums of any run of digits come from two running sums, one for each parity.
        digit = np.flatnonzero(kind == DIGITS)
        value = data[digit].astype(np.int64) - 48
        double = 2 * value - 9 * (value > 4)
        even = np.arange(len(value)) % 2 == 0
        self.sums = [np.concatenate(([0], np.cumsum(np.where(even == side, value, double)))) for side in (False, True)]
        self.before = np.searchsorted(digit, self.start)
        place = data[self.start].astype(np.int64) - 48
        for step in (1, 2):
            more = (self.length > step) & (self.length < 4)
            place = np.where(more, place * 10 + data[np.minimum(self.start + step, len(data) - 1)] - 48, place)
        self.octet = (self.kind == DIGITS) & (self.length < 4) & (place <= 255)


class Candidates(NamedTuple):
    start: np.ndarray
    stop: np.ndarray
    #: One row per segment: the numbers of its features.
    features: np.ndarray


#: Sizes of the groups of features; of each group a segment has exactly one.
GROUPS = (1, 21, 20, 20, 3, 6, 6, 3, 3, 2, 11, 11, 11, 11, 9)
FIRST_FEATURE = np.concatenate(([0], np.cumsum(GROUPS)[:-1]))


def candidates(tokens: Tokens, at: np.ndarray, taken: np.ndarray) -> Candidates:
    """All segments from the tokens ``at`` on that may be personal data and use no token that is ``taken``.

    A segment has one @ and no space, or neither letters nor @ but 4 to 19 digits.
    """
    kind, n = tokens.kind, len(tokens.kind)
    blocked = taken | (kind == END) | (kind == OTHER)
    at = at[~blocked[at] & np.isin(kind[at], (LETTERS, DIGITS, PLUS, OPENING))]
    count = {k: np.zeros(len(at), dtype=np.int64) for k in (LETTERS, SPACE, DOT, HYPHEN, PLUS, CLOSING, AT)}
    digits, longest, shortest, octets = (np.zeros(len(at), dtype=np.int64) for _ in range(4))
    shortest += 99
    after_at = np.zeros(len(at), dtype=np.int64)
    out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, len(GROUPS)), np.int64))]
    edge = np.concatenate(([END], kind, [END]))
    for size in range(1, MAX_TOKENS + 1):
        last = at + size - 1
        go = last < n
        go[go] = ~blocked[last[go]]
        go &= (digits <= 19) & ((count[AT] == 0) | (count[SPACE] == 0)) & ((count[LETTERS] == 0) | (count[SPACE] == 0))
        at, last, digits, longest, shortest, octets, after_at = (
            x[go] for x in (at, last, digits, longest, shortest, octets, after_at))
        count = {k: v[go] for k, v in count.items()}
        if not len(at):
            break
        now, length = kind[last], tokens.length[last]
        for k, v in count.items():
            v += now == k
        digits += length
        longest = np.maximum(longest, length)
        shortest = np.where(length > 0, np.minimum(shortest, length), shortest)
        octets += tokens.octet[last]
        after_at += (now == DOT) & (count[AT] > 0)
        ends = (now == LETTERS) | (now == DIGITS)
        mail = (count[AT] == 1) & (count[SPACE] == 0) & (after_at > 0)
        number = (count[AT] == 0) & (count[LETTERS] == 0) & (digits >= 4) & (digits <= 19)
        keep = np.flatnonzero(ends & (mail | number))
        if not len(keep):
            continue
        first, end = tokens.before[at[keep]], tokens.before[at[keep]] + digits[keep]
        total = np.where((end - 1) % 2 == 0, tokens.sums[1][end] - tokens.sums[1][first],
                         tokens.sums[0][end] - tokens.sums[0][first])
        pick = lambda values, most: np.minimum(values[keep], most)
        card = (digits[keep] >= 12) & number[keep]
        quad = (octets[keep] == 4) & (count[DOT][keep] == 3) & (size == 7)
        groups = [np.zeros(len(keep), np.int64), pick(digits, 20), pick(longest, 19), pick(shortest, 19),
                  np.where(card, 1 + (total % 10 == 0), 0), pick(count[SPACE], 5), pick(count[DOT], 5),
                  pick(count[HYPHEN], 2), np.where(mail[keep], 1 + (now[keep] == LETTERS), 0), quad.astype(np.int64),
                  kind[at[keep]], now[keep], edge[at[keep]], edge[last[keep] + 2],
                  3 * pick(count[PLUS], 2) + pick(count[CLOSING], 2)]
        out.append((at[keep], last[keep] + 1, np.stack(groups, axis=1) + FIRST_FEATURE))
    return Candidates(*(np.concatenate(x) for x in zip(*out)))


def label_segments(tokens: Tokens, taken: np.ndarray, weights: np.ndarray) -> list[tuple[int, int, int]]:
    """The best set of segments that don't overlap: first token, kind, token after the last.

    A token outside any segment scores 0.
    """
    good = []
    for first in range(0, len(tokens.kind), BLOCK_TOKENS):
        at = np.arange(first, min(first + BLOCK_TOKENS, len(tokens.kind)))
        found = candidates(tokens, at, taken)
        scores = weights[found.features].sum(axis=1)
        i, kind = np.nonzero((scores > 0) & (scores == scores.max(axis=1, keepdims=True, initial=0)))
        good += zip(found.stop[i].tolist(), found.start[i].tolist(), kind.tolist(), scores[i, kind].tolist())
    # The best score rises only where a segment ends, so just these places are kept.
    ends, best, back = [0], [0.0], [None]
    for stop, start, kind, score in sorted(good):
        low = len(ends) - 1
        while ends[low] > start:
            low -= 1
        if best[low] + score > best[-1]:
            if ends[-1] < stop:
                ends.append(stop), best.append(0.0), back.append(None)
            best[-1], back[-1] = best[low] + score, (low, (start, kind, stop))
    out, place = [], len(ends) - 1
    while back[place]:
        place, segment = back[place]
        out.append(segment)
    return out[::-1]


def _made_up(rng: random.Random, kind: int) -> str:
    """Invented personal data, to learn from."""
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    name = lambda: "".join(rng.choice("abcdeghilmnorstu") for _ in range(rng.randint(2, 8)))
    if kind == 0:
        local = rng.choice([name(), f"{name()}.{name()}", f"{name()}.{digits(2)}", f"{name()}_{name()}", digits(2)])
        return f"{local}@{name()}{rng.choice(['', digits(1)])}{rng.choice(['', '.' + name()])}.{rng.choice(['com', 'org', 'de', 'net'])}"
    if kind == 1:
        return ".".join(str(rng.randint(0, 255)) for _ in range(4))
    if kind == 2:
        body = rng.choice("3456") + digits(rng.choice([14, 14, 14, 13, 12, 17]))
        number = next(body + d for d in "0123456789" if passes_luhn((body + d).encode()))
        return rng.choice(["", "", " ", "-"]).join(number[i:i + 4] for i in range(0, len(number), 4))
    return rng.choice([f"+1 ({digits(3)}) {digits(3)}-{digits(4)}", f"({digits(3)}) {digits(3)}-{digits(4)}",
                       f"+{digits(2)} {digits(3)} {digits(7)}", f"+{digits(2)} {digits(2)} {digits(2)} {digits(2)} {digits(2)}",
                       f"+1-{digits(3)}-{digits(3)}-{digits(4)}", f"+{digits(11)}"])


def _harmless(rng: random.Random) -> str:
    """Invented numbers and codes that are nobody's."""
    number = lambda most: str(rng.randint(0, most))
    long = "".join(rng.choice("0123456789") for _ in range(rng.randint(10, 19)))
    return rng.choice([
        number(10 ** rng.randint(1, 8)), f"{number(30)}-{number(12)}-{rng.randint(1900, 2100)}",
        f"{rng.randint(1900, 2100)}-{rng.randint(10, 12)}-{rng.randint(10, 30)}", f"{number(99)}.{number(99)}.{number(99)}",
        f"{number(999)}.{number(99)}", " ".join(number(10 ** rng.randint(1, 4)) for _ in range(rng.randint(2, 9))),
        long if not passes_luhn(long.encode()) else number(99), "%030x" % rng.getrandbits(120),
        f"{number(20)}:{rng.randint(10, 59)}", f"{rng.randint(256, 999)}.{number(999)}.{number(999)}.{number(999)}",
        f"{number(999)}-{number(999)}", "@home", "word", "x@y"])


@cache
def learned_weights(lines: int = TRAINING_LINES, rounds: int = 60, decay: float = 1e-3) -> np.ndarray:
    """Weights (features by kinds) that make the known segments of made-up lines likeliest."""
    rng = random.Random(11)
    text, known, line_of = bytearray(b"\n"), {}, []
    for _ in range(lines):
        for _ in range(rng.randint(1, 4)):
            kind = rng.choice([0, 1, 2, 3, None, None])
            part = (_harmless(rng) if kind is None else _made_up(rng, kind)).encode()
            if kind is not None:
                known[len(text), len(text) + len(part)] = kind
            text += part + rng.choice([b" ", b" ", b" ", b", ", b"; ", b" and "])
        text += b"\n"
    tokens = Tokens(np.frombuffer(bytes(text), dtype=np.uint8))
    found = candidates(tokens, np.arange(len(tokens.kind)), np.zeros(len(tokens.kind), dtype=bool))
    gold = np.zeros((len(found.start), len(KINDS)))
    for i, span in enumerate(zip(tokens.start[found.start].tolist(), tokens.end[found.stop - 1].tolist())):
        if span in known:
            gold[i, known[span]] = 1
    # All lines advance together, one token a step.
    breaks = np.flatnonzero(tokens.kind == END)
    line = np.searchsorted(breaks, found.start) - 1
    start, stop = found.start - breaks[line] - 1, found.stop - breaks[line] - 1
    width = int(np.diff(breaks).max())
    by_stop = [np.flatnonzero(stop == t) for t in range(width + 1)]
    by_start = [np.flatnonzero(start == t) for t in range(width + 1)]
    weights = np.zeros((sum(GROUPS), len(KINDS)))
    speed, size = np.zeros_like(weights), np.zeros_like(weights)
    for round_ in range(1, rounds + 1):
        scores = weights[found.features].sum(axis=1)
        score = np.logaddexp.reduce(scores, axis=1)
        ahead, behind = (np.zeros((width + 1, len(breaks) - 1)) for _ in range(2))
        for t in range(1, width + 1):
            ahead[t] = ahead[t - 1]
            i = by_stop[t]
            np.logaddexp.at(ahead[t], line[i], ahead[start[i], line[i]] + score[i])
        for t in range(width - 1, -1, -1):
            behind[t] = behind[t + 1]
            i = by_start[t]
            np.logaddexp.at(behind[t], line[i], behind[stop[i], line[i]] + score[i])
        share = np.exp(ahead[start, line] + scores.T + behind[stop, line] - ahead[width, line]).T
        step = np.stack([np.bincount(found.features.ravel(), np.repeat(gold[:, k] - share[:, k], len(GROUPS)),
                                     len(weights)) for k in range(len(KINDS))], axis=1) / lines - decay * weights
        speed, size = 0.9 * speed + 0.1 * step, 0.99 * size + 0.01 * step ** 2
        weights += 0.3 * (speed / (1 - 0.9 ** round_)) / (np.sqrt(size / (1 - 0.99 ** round_)) + 1e-6)
    return weights


def regions(data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int]]:
    """Stretches of text that may hold personal data: words with digits or @, with what joins them."""
    seeds, blanks, raw = np.flatnonzero(SEEDS[data]), np.flatnonzero(BLANKS[data]), data.tobytes()
    if not len(seeds):
        return []
    row, blank = np.searchsorted(offsets, seeds, "right"), np.searchsorted(blanks, seeds)
    starts = np.maximum(offsets[row - 1], np.append(blanks, 0)[blank - 1] * (blank > 0) + (blank > 0))
    ends = np.minimum(offsets[row], np.append(blanks, len(data))[blank])
    first = np.ones(len(seeds), dtype=bool)
    first[1:] = starts[1:] != starts[:-1]
    out: list[tuple[int, int]] = []
    for start, end, text_start in zip(starts[first].tolist(), ends[first].tolist(), offsets[row[first] - 1].tolist()):
        if out and out[-1][0] >= text_start and not raw[out[-1][1]:start].strip(b" ().-"):
            out[-1] = (out[-1][0], end)
        else:
            out.append((start, end))
    return out


def find_spans(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray) -> list[tuple[int, int, int, bool]]:
    """Start, kind, end (in bytes of ``data``) and whether a pattern found it, for all texts."""
    stretches, raw = regions(data, offsets), data.tobytes()
    if not stretches:
        return []
    joined = b"\n" + b"\n".join(raw[a:b] for a, b in stretches) + b"\n"
    shift, at = np.empty(len(stretches), dtype=np.int64), 1
    firsts = np.empty(len(stretches), dtype=np.int64)
    for i, (a, b) in enumerate(stretches):
        firsts[i], shift[i] = at, a - at
        at += b - a + 1
    ruled = match_patterns(joined)
    tokens = Tokens(np.frombuffer(joined, dtype=np.uint8))
    cover = np.zeros(len(tokens.start) + 1, dtype=np.int64)
    spans = np.array([(a, b) for a, _, b in ruled], dtype=np.int64).reshape(-1, 2)
    np.add.at(cover, np.searchsorted(tokens.start, spans[:, 0], "right") - 1, 1)
    np.add.at(cover, np.searchsorted(tokens.start, spans[:, 1], "left"), -1)
    added = [(int(tokens.start[a]), kind, int(tokens.end[b - 1]))
             for a, kind, b in label_segments(tokens, np.cumsum(cover[:-1]) > 0, weights)]
    both = sorted([(*s, True) for s in ruled] + [(*s, False) for s in added])
    move = shift[np.searchsorted(firsts, [s[0] for s in both], "right") - 1].tolist()
    return [(a + m, kind, b + m, rule) for (a, kind, b, rule), m in zip(both, move)]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every text: doc_id and spans, an array of kind, start, end and by_pattern.

    ``start`` and ``end`` (exclusive) count code points. Spans are in order of start and kind.
    Those of the patterns are always kept; the model adds others beside them. Null and empty
    texts have no spans; repeated rows are judged alike; other columns are ignored.
    """
    weights = docs.sparkSession.sparkContext.broadcast(learned_weights())
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())])

    def search(batches):
        for batch in textbytes.slices(batches):
            data, offsets = textbytes.flat_bytes(batch.column("text"))
            found = find_spans(data, offsets, weights.value)
            inner = np.flatnonzero((data & 0xC0) == 0x80)
            bounds = np.array([(s[0], s[2]) for s in found], dtype=np.int64).reshape(-1, 2)
            row = np.searchsorted(offsets, bounds[:, 0], "right") - 1
            points = bounds - np.searchsorted(inner, bounds)
            points -= (offsets[row] - np.searchsorted(inner, offsets[row]))[:, None]
            values = pa.StructArray.from_arrays([
                pa.array([KINDS[s[1]] for s in found], pa.string()), pa.array(points[:, 0]), pa.array(points[:, 1]),
                pa.array([s[3] for s in found], pa.bool_())], fields=list(span))
            firsts = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(firsts), values)],
                                             names=["doc_id", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {kind}, spans array<struct<kind:string,start:bigint,end:bigint,by_pattern:boolean>>")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in all documents.

    The counts and base_sha256 cover what the patterns found; spans lists everything.
    """
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))
    base = F.filter("spans", lambda s: s["by_pattern"])
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", "spans", base.alias("base")).select(
        "doc_id", *map(count, KINDS), F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
