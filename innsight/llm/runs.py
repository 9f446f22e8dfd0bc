"""Stretches of a text in which the same words come round again and again.

A run is a stretch of consecutive words that repeats with its smallest period at least
``LEAST_REPEATS`` times over, holds ``LEAST_WORDS`` words or more, and can't be extended.
Runs are found on a grammar instead of the text:

1. Re-Pair replaces the most frequent pair of neighbouring symbols by a new symbol, until
   no pair occurs twice in its document. A pass takes every pair that is more frequent
   than the pairs it overlaps, so few passes do. What is left of a document is joined in
   pairs to a balanced tree.
2. A run lies across the boundary between the two parts of the smallest symbol that holds
   it. So each symbol's boundary is searched once: a run has two periods or more on one
   side of it, which must be equal.
3. The runs of a symbol are carried to all places where it stands. Where they go on
   beyond the symbol, a larger symbol gives the longer run, and the longest ones stay.

All documents of a slice go through these steps together as arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.text import column, mix, raw, slices, tokens

LEAST_WORDS = 6
LEAST_REPEATS = 4

_SOLID = np.ones(256, np.uint8)
_SOLID[[0x20, *range(0x09, 0x0E)]] = 0
_PRIMES = (2147483647, 2147483629)
_TESTS = 1 << 20


def _chosen(at: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Which of the pairs beginning at ``at`` to replace: those of higher rank than the
    pairs they overlap, and every other one where equal pairs overlap."""
    beside = at[1:] == at[:-1] + 1
    heads = np.flatnonzero(np.concatenate(([True], ~(beside & (rank[1:] == rank[:-1])))))
    ends = np.append(heads[1:], len(at))
    padded = np.concatenate(([0], np.where(beside, 1, 0), [0])).astype(bool)
    around = np.concatenate(([0], rank, [0])).astype(np.uint64)
    before = np.where(padded[heads], around[heads], 0)
    after = np.where(padded[ends], around[ends + 1], 0)
    wins = (rank[heads] > before) & (rank[heads] > after)
    offset = np.arange(len(at)) - np.repeat(heads, ends - heads)
    return np.repeat(wins, ends - heads) & (offset % 2 == 0)


class Grammar:
    """Re-Pair over the words of several documents; document ``i`` has the words from
    ``rows[i]`` to ``rows[i + 1]``.

    ``rule``, ``start``, ``middle`` and ``stop`` name the symbol and the words of every
    pair that was replaced; ``cuts`` are the places where the symbols left over begin.
    ``pair`` identifies each word with the next one, within its document, and ``again``
    tells whether that pair occurs twice there."""

    def __init__(self, words: np.ndarray, rows: np.ndarray):
        document = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
        symbol = mix(words + mix(document.astype(np.uint64) + np.uint64(1)))
        start, size = np.arange(len(words)), np.ones(len(words), np.int64)
        inside = np.zeros(len(words), bool)
        self.pair, self.again = np.zeros(len(words), np.uint64), np.zeros(len(words), bool)
        found = []
        first = True
        while True:
            at = np.flatnonzero((start[1:] == start[:-1] + size[:-1]) & (document[start[1:]] == document[start[:-1]]))
            key = mix(mix(symbol[at]) + symbol[at + 1])
            _, index, counts = np.unique(key, return_inverse=True, return_counts=True)
            times = counts[index]
            if first:
                self.pair[at], self.again[at[times > 1]] = key, True
                first = False
            at, key, times = at[times > 1], key[times > 1], times[times > 1]
            if not len(at):
                break
            rank = np.minimum(times, (1 << 24) - 1).astype(np.uint64) << np.uint64(40) | key >> np.uint64(24)
            take = _chosen(at, rank)
            left, key = at[take], key[take]
            found.append((key, start[left], start[left + 1], start[left + 1] + size[left + 1]))
            inside[start[left + 1]] = True
            symbol[left] = key
            size[left] += size[left + 1]
            # A symbol in no pair that occurs again will never be in one.
            stays = np.zeros(len(symbol), bool)
            stays[at] = stays[at + 1] = True
            stays[left + 1] = False
            symbol, start, size = symbol[stays], start[stays], size[stays]
        empty = (np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3)))
        self.rule, self.start, self.middle, self.stop = (np.concatenate(c) for c in zip(empty, *found, strict=True))
        self.cuts, self.rows = np.flatnonzero(~inside), rows

    def joints(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(start, middle, stop)`` of the balanced trees over the symbols left over."""
        first = np.searchsorted(self.cuts, self.rows)
        place = np.arange(len(self.cuts)) - np.repeat(first[:-1], np.diff(first))
        last = np.repeat(first[1:], np.diff(first))
        joint = np.flatnonzero(place > 0)
        reach = place[joint] & -place[joint]
        bounds = np.append(self.cuts, self.rows[-1])
        return bounds[joint - reach], bounds[joint], bounds[np.minimum(joint + reach, last[joint])]


class Blocks:
    """Comparison of blocks of words, by polynomials modulo two primes."""

    def __init__(self, words: np.ndarray):
        self.sums, self.powers = [], []
        for prime in _PRIMES:
            power = np.ones(1, np.int64)
            factor = 1_000_003
            while len(power) <= len(words):
                power = np.concatenate((power, power * factor % prime))
                factor = factor * factor % prime
            terms = (words % np.uint64(prime)).astype(np.int64) * power[: len(words)] % prime
            self.sums.append(np.concatenate(([0], np.cumsum(terms) % prime)))
            self.powers.append(power)

    def repeat(self, start: np.ndarray, period: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether the ``size`` words from ``start`` on stand ``period`` words later too."""
        same = np.ones(len(start), bool)
        for prime, sums, power in zip(_PRIMES, self.sums, self.powers, strict=True):
            here = (sums[start + size] - sums[start]) % prime * power[period] % prime
            same &= here == (sums[start + period + size] - sums[start + period]) % prime
        return same


def _across(grammar: Grammar, blocks: Blocks, low: np.ndarray, middle: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(symbol, start, stop, period)`` of the runs across each ``middle`` between
    ``low`` and ``high``."""
    pair = grammar.pair
    # No run holds a pair of words that occurs once. The stretches between those bound the search.
    breaks = np.flatnonzero(~grammar.again) + 1
    behind = np.searchsorted(breaks, middle, "left")
    low = np.maximum(low, np.concatenate(([0], breaks))[behind])
    high = np.minimum(high, np.append(breaks, len(pair))[behind])
    most = np.where((high - low >= LEAST_WORDS) & (low < middle) & (middle < high), (high - low) // LEAST_REPEATS, 0)
    ends = np.cumsum(most)
    found = []
    first = 0
    while first < len(most):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + _TESTS, "right")))
        symbol = np.repeat(np.arange(first, last), most[first:last])
        period = np.arange(len(symbol)) - np.repeat(np.cumsum(most[first:last]) - most[first:last], most[first:last]) + 1
        first = last
        m, lo, hi = middle[symbol], low[symbol], high[symbol]
        for start in (m, m - 2 * period):
            fits = np.flatnonzero((start >= lo) & (start + 2 * period <= hi))
            s, q, i = start[fits], period[fits], symbol[fits]
            near = s if start is m else np.maximum(m[fits] - 2 - q, 0)
            alike = pair[near] == pair[np.minimum(near + q, len(pair) - 1)]
            s, q, i = s[alike], q[alike], i[alike]
            whole = blocks.repeat(s, q, q)
            s, q, i = s[whole], q[whole], i[whole]
            e = s + q
            step = 1 << int((high[i] - low[i]).max(initial=1)).bit_length()
            while step:
                more = np.flatnonzero(e + step + q <= high[i])
                e[more[blocks.repeat(e[more], q[more], np.full(len(more), step))]] += step
                more = np.flatnonzero(s - step >= low[i])
                s[more[blocks.repeat(s[more] - step, q[more], np.full(len(more), step))]] -= step
                step //= 2
            long = e + q - s >= np.maximum(LEAST_WORDS, LEAST_REPEATS * q)
            found.append((i[long], s[long], (e + q)[long], q[long]))
    if not found:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    symbol, start, stop, period = (np.concatenate(c) for c in zip(*found, strict=True))
    # Multiples of the smallest period give the same stretch.
    order = np.lexsort((period, stop, start, symbol))
    symbol, start, stop, period = symbol[order], start[order], stop[order], period[order]
    new = np.ones(len(order), bool)
    new[1:] = (symbol[1:] != symbol[:-1]) | (start[1:] != start[:-1]) | (stop[1:] != stop[:-1])
    return symbol[new], start[new], stop[new], period[new]


def find_runs(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, stop, period)`` of all runs, by start and period. Words are given by
    their hashes, and documents by the places where they begin and end."""
    none = tuple(np.zeros(0, np.int64) for _ in range(3))
    if len(words) < LEAST_WORDS:
        return none
    grammar, blocks = Grammar(words, rows), Blocks(words)
    runs = [_across(grammar, blocks, *grammar.joints())[1:]]
    order = np.argsort(grammar.rule, kind="stable")
    rule, begins = grammar.rule[order], grammar.start[order]
    heads = np.flatnonzero(np.concatenate(([True], rule[1:] != rule[:-1]))) if len(rule) else np.zeros(0, np.int64)
    one = order[heads]
    symbol, start, stop, period = _across(grammar, blocks, grammar.start[one], grammar.middle[one], grammar.stop[one])
    times = np.diff(np.append(heads, len(rule)))[symbol]
    each = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(heads[symbol], times)
    moved = begins[each] - np.repeat(grammar.start[one][symbol], times)
    runs.append((np.repeat(start, times) + moved, np.repeat(stop, times) + moved, np.repeat(period, times)))
    start, stop, period = (np.concatenate(c) for c in zip(*runs, strict=True))
    if not len(start):
        return none
    order = np.lexsort((-stop, start, period))
    start, stop, period = start[order], stop[order], period[order]
    base = period * (len(words) + 1)
    reach = np.concatenate(([-1], np.maximum.accumulate(base + stop)[:-1]))
    longest = base + stop > reach
    start, stop, period = start[longest], stop[longest], period[longest]
    order = np.lexsort((period, start))
    return start[order], stop[order], period[order]


_RUNS = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, runs, collapsed)`` for every row: its runs ``(start, length, period)`` in
    words, by start and period, and the text with each run cut down to its first period.

    Words are split at ASCII white space, compare as they are written and count from 0;
    ``collapsed`` has one blank between them. Null and blank texts have no run and collapse
    to an empty text. Rows are judged one by one, so repeated rows and null ids stay. Other
    columns are not read."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = column(batch, "text")
            words, rows = tokens(*raw(texts), _SOLID)
            start, stop, period = find_runs(words, rows)
            change = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(stop, minlength=len(words) + 1)
            kept = np.cumsum(change)[:-1] == 0
            owner = np.searchsorted(rows, start, "right") - 1
            out = []
            for text, a, b in zip(texts.cast(pa.binary()), rows[:-1].tolist(), rows[1:].tolist(), strict=True):
                split = text.as_py().split()
                out.append(b" ".join(split if kept[a:b].all() else compress(split, kept[a:b].tolist())))
            fields = [pa.array(c) for c in (start - rows[owner], stop - start, period)]
            bounds = pa.array(np.searchsorted(owner, np.arange(len(rows))).astype(np.int32))
            runs = pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(fields, fields=list(_RUNS)))
            yield pa.RecordBatch.from_arrays([batch.column(0), runs, pa.array(out, pa.binary()).cast(pa.string())], ["id", "runs", "collapsed"])

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    schema = f"id {kind}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"
    return narrow.mapInArrow(found, schema).withColumnRenamed("id", id_col)
