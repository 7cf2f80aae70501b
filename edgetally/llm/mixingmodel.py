"""A context-mixing model over bytes: hashed-context bit predictors under gated weights.

Each symbol is predicted bit by bit. Predictors for contexts of 1, 2, 3 and 5 symbols each
keep counts of zeros and ones in a hashed table; their log odds are summed under weights
chosen by how well the longer contexts are known (logistic mixing, as in PAQ). A last
table corrects the result by what followed such predictions before. Every part of a collection
fits the weights to its own texts; the fits are then joined, each counting for as much as
its texts tell about a weight, and the corrections are added up.

A text's tokens are then predicted by the byte model, by how often words occur in the
collection and by how often they occurred earlier in the text; the weights of the three
follow how well each has done so far in that text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from edgetally.llm import textbytes

ORDERS = (1, 2, 3, 5)
REACH = max(ORDERS)
SLOT_BITS = 19
LEVELS = 5
STEPS = 32
NEWTON_STEPS = 4
#: How firmly weights that little is known about stay where they start.
RIDGE = 10.0
#: Symbols whose chances a scoring task remembers, as a power of two.
RECENT_BITS = 20
#: Distinct symbols in context that are counted or learned from at once.
TALLY = 1 << 20
PRIOR = np.array([[0.5], [0.45], [0.05]])
INERTIA = 5.0
SPACE, END = 32, 10
KEY = np.uint64((1 << 8 * (REACH + 1)) - 1)

TOKEN_BYTES = np.ones(256, dtype=bool)
TOKEN_BYTES[[32, 9, 10, 11, 12, 13]] = False
SYMBOLS = np.where(TOKEN_BYTES, textbytes.LOWER, SPACE).astype(np.uint8)


class Stream:
    """Lower-cased texts as symbols: every word and a space, an end mark after each text.

    ``keys`` packs each symbol with the five before it; a text begins with empty context.
    """

    def __init__(self, column: pa.Array):
        kind = column.type
        data, offsets = textbytes.flat_bytes(pc.binary_join_element_wise(
            pa.scalar("\0" * REACH, kind), pc.fill_null(column, ""), pa.scalar(" \n", kind), pa.scalar("", kind)))
        heads, ends = (offsets[:-1, None] + np.arange(REACH)).ravel(), offsets[1:] - 1
        inside = TOKEN_BYTES[data]
        inside[heads] = False
        after = np.zeros(len(data), dtype=bool)
        after[1:] = inside[:-1]
        # The first white space after a word stays, as a space.
        keep, first = inside | after, inside & ~after
        keep[heads] = keep[ends] = first[ends] = True
        out = SYMBOLS[data[keep]]
        self.stop = np.cumsum(np.add.reduceat(keep, offsets[:-1], dtype=np.int64))
        self.begin = np.concatenate(([0], self.stop[:-1])) + REACH
        out[self.stop - 1] = END
        # Where each token starts, the end mark of each text after its words.
        self.tokens = np.flatnonzero(first[keep])
        self.scored = np.ones(len(out), dtype=bool)
        self.scored[(self.begin[:, None] - 1 - np.arange(REACH)).ravel()] = False
        self.keys = out.astype(np.uint64)
        for n in (1, 2, 4):
            self.keys[n:] |= self.keys[:-n] << np.uint64(8 * n)
        self.keys &= KEY


def slots(keys: np.ndarray) -> list[np.ndarray]:
    """A hash of each order's context, to be combined with a bit's place in its symbol."""
    context = keys >> np.uint64(8)
    return [textbytes.mix((context & np.uint64((1 << 8 * order) - 1)) ^ np.uint64(order << 56)) for order in ORDERS]


def bits_of(keys: np.ndarray, contexts: list[np.ndarray]):
    """For each of a symbol's eight bits: its number, its value and every order's slot."""
    symbol = (keys & np.uint64(255)).astype(np.int64)
    for i in range(8):
        node = ((symbol | 256) >> (8 - i)).astype(np.uint64)
        yield i, (symbol >> (7 - i)) & 1, [((c + node * textbytes.PLACE_VALUES[7]) * textbytes.PLACE_VALUES[11]
                                            >> np.uint64(64 - SLOT_BITS)).astype(np.int64) for c in contexts]


def count_bits(keys: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Zeros and ones seen in every slot of every order; ``times`` is how often a key occurs."""
    found = [[] for _ in ORDERS]
    for _, bit, places in bits_of(keys, slots(keys)):
        for order, place in enumerate(places):
            found[order].append(place * 2 + bit)
    return np.stack([np.bincount(np.concatenate(x), np.tile(times, 8), 2 << SLOT_BITS) for x in found])


def tally(stream: Stream) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys, sorted, how often each occurs, and in how many texts."""
    text = np.repeat(np.arange(len(stream.begin), dtype=np.uint64) & np.uint64(0xFFFF), stream.stop - stream.begin)
    packed = np.sort(stream.keys[stream.scored] << np.uint64(16) | text)
    keys = packed >> np.uint64(16)
    other = np.ones(len(packed), dtype=bool)
    other[1:] = packed[1:] != packed[:-1]
    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[at], np.diff(np.append(at, len(keys))), np.add.reduceat(other, at, dtype=np.int64)


def tallies(columns: Iterable[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Tallies of all texts, joined as far as they fit: keys, times and texts."""
    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for column in columns:
        held.append(tally(Stream(column)))
        if sum(len(x[0]) for x in held) > TALLY:
            held = [joined(held)]
            if len(held[0][0]) > TALLY // 2:
                yield held.pop()
    if held:
        yield joined(held)


def joined(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, times, texts = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[at], np.add.reduceat(times[order], at), np.add.reduceat(texts[order], at)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions in the order of their keys, the first of each distinct key, and their counts."""
    order, first = textbytes.ordered_groups(textbytes.mix(keys))
    at = np.flatnonzero(first)
    return order, at, np.diff(np.append(at, len(order)))


def odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones + 0.1) / (zeros + 0.1)).astype(np.float32)


def level(total: np.ndarray) -> np.ndarray:
    """How well a context is known, from 0 (never seen) to 4."""
    return sum((total > 4 ** i - 1).astype(np.uint8) for i in range(LEVELS - 1))


def fitted(inputs: np.ndarray, hits: np.ndarray, times: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights of a logistic regression by Newton's method, and how sharply the rows determine them."""
    weights, ridge = start.astype(np.float64), RIDGE * np.eye(len(start))
    for _ in range(NEWTON_STEPS):
        one = 1 / (1 + np.exp(-np.clip(inputs @ weights.astype(np.float32), -12, 12)))
        sharp = ((inputs * (times * one * (1 - one))[:, None]).T @ inputs).astype(np.float64)
        pull = (times * (hits - one)) @ inputs - RIDGE * (weights - start)
        weights += np.clip(np.linalg.solve(sharp + ridge, pull), -0.5, 0.5)
    return weights, sharp


class Model:
    """Predictor tables, weights and corrections.

    What texts tell about the latter two is a vector (``evidence``). Vectors of different
    texts are added up before they are put to use (``settle``).
    """

    def __init__(self, counts: np.ndarray):
        zeros, ones = counts[:, 0::2], counts[:, 1::2]
        self.odds, self.level = odds(zeros, ones), level(zeros + ones)
        self.weights = np.full((8 * LEVELS * LEVELS, len(ORDERS) + 1), 0.3, dtype=np.float32)
        self.weights[:, -1] = 0
        centres = np.linspace(-12, 12, STEPS + 1)
        self.seen = np.tile(np.stack((1 / (1 + np.exp(centres)), 1 / (1 + np.exp(-centres)))) * 20, (8 * LEVELS, 1, 1))
        self.evidence_size = self.weights.size * (self.weights.shape[1] + 1) + self.seen.size
        self.recent = None

    def mix(self, i: int, inputs: np.ndarray, known: tuple[np.ndarray, np.ndarray]):
        """Gate, log odds before correction, and the cell of the correction table."""
        gate = (i * LEVELS + known[0].astype(np.int64)) * LEVELS + known[1]
        total = np.einsum("ij,ij->i", inputs, self.weights[gate])
        step = np.rint((np.clip(total, -12, 12) + 12) * (STEPS / 24)).astype(np.int64)
        return gate, total, (i * LEVELS + known[1].astype(np.int64), step)

    def chance(self, total: np.ndarray, cell: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """The chance of a one: the mean of the mixed and the corrected prediction."""
        zeros, ones = self.seen[cell[0], 0, cell[1]], self.seen[cell[0], 1, cell[1]]
        return np.clip((1 / (1 + np.exp(-np.clip(total, -12, 12))) + ones / (zeros + ones)) / 2, 1e-6, 1 - 1e-6)

    def log10(self, keys: np.ndarray) -> np.ndarray:
        """The log10 probability of each key's symbol after its context."""
        out = np.zeros(len(keys))
        for i, bit, places in bits_of(keys, slots(keys)):
            inputs = np.stack([*(self.odds[o][p] for o, p in enumerate(places)), np.ones(len(keys), np.float32)], axis=1)
            _, total, cell = self.mix(i, inputs, (self.level[2][places[2]], self.level[3][places[3]]))
            one = self.chance(total, cell)
            out += np.log10(np.where(bit == 1, one, 1 - one))
        return out

    def spell(self, keys: np.ndarray) -> np.ndarray:
        """As ``log10``, for keys in text order, most of which occurred lately."""
        if self.recent is None:
            self.recent = np.full(1 << RECENT_BITS, ~np.uint64(0)), np.zeros(1 << RECENT_BITS)
        held, chances = self.recent
        place = (keys * textbytes.PLACE_VALUES[0] >> np.uint64(64 - RECENT_BITS)).astype(np.int64)
        out = chances[place]
        new = np.flatnonzero(held[place] != keys)
        if len(new):
            order, at, times = distinct(keys[new])
            first = new[order[at]]
            chance = self.log10(keys[first])
            out[new[order]] = np.repeat(chance, times)
            held[place[first]], chances[place[first]] = keys[first], chance
        return out

    def evidence(self, counts: np.ndarray, keys: np.ndarray, times: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """What distinct keys tell about weights and corrections.

        ``counts`` include these keys, each ``times`` times in ``texts`` texts. As a text is
        to be predicted from others, its own share of a key is taken out of the counts.
        """
        gates, width = LEVELS * LEVELS, len(ORDERS) + 1
        sharp, pull, seen = np.zeros((8 * gates, width, width)), np.zeros((8 * gates, width)), np.zeros(self.seen.shape)
        rows, own, times = np.arange(len(keys)), (times / texts).astype(np.float32), times.astype(np.float32)
        for i, bit, places in bits_of(keys, slots(keys)):
            inputs, known = np.ones((len(keys), width), dtype=np.float32), []
            for order, place in enumerate(places):
                left = counts[order].reshape(-1, 2)[place]
                left[rows, bit] = np.maximum(left[rows, bit] - own, 0)
                inputs[:, order] = odds(left[:, 0], left[:, 1])
                known.append(level(left[:, 0] + left[:, 1]))
            gate = known[2] * np.uint8(LEVELS) + known[3]
            turn = np.argsort(gate, kind="stable")
            inputs, hits, often = inputs[turn], bit[turn], times[turn]
            ones = hits.astype(np.float32)
            edges = np.searchsorted(gate[turn], np.arange(gates + 1))
            for g in np.flatnonzero(np.diff(edges)):
                part, at = slice(edges[g], edges[g + 1]), i * gates + g
                weights, sharp[at] = fitted(inputs[part], ones[part], often[part], self.weights[at])
                pull[at] = sharp[at] @ weights
                step = np.rint((np.clip(inputs[part] @ weights.astype(np.float32), -12, 12) + 12) * (STEPS / 24)).astype(np.int64)
                seen[i * LEVELS + g % LEVELS] += np.bincount(
                    hits[part] * (STEPS + 1) + step, often[part], 2 * (STEPS + 1)).reshape(2, -1)
        return np.concatenate((sharp.ravel(), pull.ravel(), seen.ravel()))

    def settle(self, evidence: np.ndarray) -> None:
        """Set weights and corrections by the evidence of all texts."""
        gates, width = self.weights.shape
        sharp, pull, seen = np.split(evidence[:self.evidence_size], np.cumsum((gates * width * width, gates * width)))
        self.weights = np.linalg.solve(sharp.reshape(gates, width, width) + RIDGE * np.eye(width),
                                       (pull.reshape(gates, width) + RIDGE * self.weights)[:, :, None])[:, :, 0].astype(np.float32)
        self.seen = self.seen + seen.reshape(self.seen.shape)

    def learn(self, counts: np.ndarray, keys: np.ndarray) -> None:
        """Learn from one text whose own bits are in ``counts``."""
        keys, times = np.unique(keys, return_counts=True)
        self.settle(self.evidence(counts, keys, times, np.ones(len(keys))))


def earlier_in_text(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """How often each word occurred before in its own text."""
    order, first = textbytes.ordered_groups(textbytes.mix(words ^ textbytes.mix(rows + 1)))
    at = np.arange(len(order))
    out = np.empty(len(order), dtype=np.int64)
    out[order] = at - np.maximum.accumulate(np.where(first, at, 0))
    return out


def combine(logs: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """log10 probability of each token from its log10 probability under the three predictors.

    ``firsts`` has the first token of each text. A predictor's weight is its share in the
    tokens before, so the weights never depend on the token that is predicted. Chances are
    taken relative to the largest, so a long token's may be as small as it is.
    """
    top = logs.max(axis=0)
    chances = 10 ** (logs - top)
    share = PRIOR * chances
    share /= share.sum(axis=0)
    n = chances.shape[1]
    start = np.repeat(firsts, np.diff(np.append(firsts, n)))
    run = np.concatenate((np.zeros((len(PRIOR), 1)), np.cumsum(share, axis=1)), axis=1)
    earlier = np.maximum(run[:, :-1] - run[:, start], 0)
    done = np.arange(n) - start
    weights = (INERTIA * PRIOR + earlier) / (INERTIA + done)
    weights = 0.98 * weights + 0.02 * PRIOR
    return top + np.log10((weights / weights.sum(axis=0) * chances).sum(axis=0))
