"""Documents that contain items of a benchmark.

A document is read in windows as long as an item, and both are compared by
their word shingles in three steps:

1. A window that resembles an item lacks few of its shingles, so it has one at
   least of the item's rarest. Windows are laid around those only, and phrases that
   many items share cost nothing.
2. A window's SimHash over its shingles is looked up in a multi-index: the 64
   bits are cut into four blocks, and two fingerprints within the radius differ
   in at most a quarter of it in one block at least. Each block's index lists
   the items for every such value, so no item within the radius is missed.
3. The items found are compared exactly: the weighted Jaccard similarity of the
   two multisets of shingles.

The benchmark is bounded per pass: a larger one is read in parts, each against
all documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.sizes import broadcast_if_small
from innsight.llm.text import LETTERS, ROW_KEY, column, mix, raw, row_key, slices, tokens
from innsight.session import materialize

RADIUS = 19
"""Differing bits up to which fingerprints are compared exactly. At a similarity
of 0.8 about ten of the 64 bits differ, with a deviation of three."""
ITEMS_PER_PASS = 5_000
_BLOCKS = 4
_WINDOWS = 1 << 19
"""Windows that are compared at once."""


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive words."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, np.uint64)
    for j in range(size):
        total = total * np.uint64(0x100000001B3) + words[j : j + count]
    return mix(total)


def _bits(hashes: np.ndarray) -> np.ndarray:
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _fingerprints(ones: np.ndarray, total: np.ndarray) -> np.ndarray:
    majority = (2 * ones > total[:, None]).astype(np.uint8)
    return np.packbits(majority, axis=1, bitorder="little").view(np.uint64).ravel()


class Items:
    """Benchmark items of one shingle size."""

    def __init__(self, items: list[tuple[int, np.ndarray]], size: int, least: float):
        self.size, self.least = size, least
        self.ids = [i for i, _ in items]
        self.lengths = np.array([len(w) for _, w in items])
        self.grams = [shingles(w, size) for _, w in items]
        self.counts = [Counter(g.tolist()) for g in self.grams]
        every = np.concatenate(self.grams)
        owner = np.repeat(np.arange(len(items)), [len(g) for g in self.grams])
        _, index, holders = np.unique(every, return_inverse=True, return_counts=True)
        order = np.lexsort((every, holders[index], owner))
        sizes = np.array([len(g) for g in self.grams])
        place = np.arange(len(every)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        # A match shares this part of an item's shingles at least, and so one of the others or more.
        rare = order[place <= np.repeat(sizes - np.ceil(least * sizes - 1e-9), sizes)]
        order = rare[np.argsort(every[rare], kind="stable")]
        self.gram, self.owner = every[order], owner[order]
        self.prints = np.concatenate([_fingerprints(_bits(g).sum(0, np.int64)[None], np.array([len(g)])) for g in self.grams])
        self.near = [self._index(block) for block in range(_BLOCKS)]

    def _index(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """For every 16-bit value, the items whose block lies near it."""
        flips = [sum(1 << b for b in bits) for n in range(RADIUS // _BLOCKS + 1) for bits in combinations(range(16), n)]
        values = (self.prints >> np.uint64(16 * block) & np.uint64(0xFFFF)).astype(np.int64)
        near = (values[:, None] ^ np.array(flips)).ravel()
        order = np.argsort(near, kind="stable")
        return np.repeat(np.arange(len(self.ids), dtype=np.int32), len(flips))[order], np.searchsorted(near[order], np.arange(65537))

    def matches(self, words: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
        """``(row, item, first word, words, similarity)`` of every window that
        reaches the least similarity."""
        grams = shingles(words, self.size)
        if not len(grams):
            return
        row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
        first = np.searchsorted(self.gram, grams)
        known = self.gram[np.minimum(first, len(self.gram) - 1)] == grams
        at = np.flatnonzero(known & (row[: len(grams)] == row[self.size - 1 :]))
        if not len(at):
            return
        first, last = first[at], np.searchsorted(self.gram, grams[at], "right")
        item = self.owner[np.arange((last - first).sum()) + np.repeat(first - np.cumsum(last - first) + (last - first), last - first)]
        yield from self._longer(grams, rows, np.repeat(row[at], last - first), item)
        seen = np.unique(np.stack((np.repeat(at, last - first), self.lengths[item])), axis=1)
        ends = np.cumsum(seen[1] - self.size + 1)
        for part in np.split(seen, np.searchsorted(ends, np.arange(_WINDOWS, ends[-1], _WINDOWS)), axis=1):
            yield from self._windows(grams, rows, row, part)

    def _windows(
        self, grams: np.ndarray, rows: np.ndarray, row: np.ndarray, seen: np.ndarray
    ) -> Iterator[tuple[int, int, int, int, float]]:
        """Matches among all windows that hold a shingle of ``seen[0]`` and have as many
        words as ``seen[1]`` says."""
        span = seen[1] - self.size + 1
        start = np.repeat(seen[0] - span + 1, span) + np.arange(span.sum()) - np.repeat(np.cumsum(span) - span, span)
        length = np.repeat(seen[1], span)
        inside = np.repeat(row[seen[0]], span)
        fits = (start >= rows[inside]) & (start + length <= rows[inside + 1])
        start, length = np.unique(np.stack((start[fits], length[fits])), axis=1)
        if not len(start):
            return
        stop = start + length - self.size + 1
        cover = np.zeros(len(grams) + 1, np.int64)
        np.add.at(cover, start, 1)
        np.add.at(cover, stop, -1)
        used = np.flatnonzero(np.cumsum(cover[:-1]) > 0)
        ones = np.concatenate((np.zeros((1, 64), np.int32), np.cumsum(_bits(grams[used]), axis=0, dtype=np.int32)))
        begin = np.searchsorted(used, start)
        prints = _fingerprints(ones[begin + stop - start] - ones[begin], stop - start)
        for window, found in self._within_radius(prints, length):
            counts = Counter(grams[start[window] : stop[window]].tolist())
            shared = sum(min(n, counts[g]) for g, n in self.counts[found].items())
            similarity = shared / (2 * int(stop[window] - start[window]) - shared)
            if similarity >= self.least:
                yield int(row[start[window]]), found, int(start[window]), int(length[window]), similarity

    def _longer(
        self, grams: np.ndarray, rows: np.ndarray, row: np.ndarray, item: np.ndarray
    ) -> Iterator[tuple[int, int, int, int, float]]:
        """Matches of whole texts with items longer than they are. ``row`` and
        ``item`` name both sides of every shared shingle."""
        words = np.diff(rows)
        short = words[row] < self.lengths[item]
        row, item = np.divmod(np.unique(row[short] * len(self.ids) + item[short]), len(self.ids))
        own, wanted = words[row] - self.size + 1, self.lengths[item] - self.size + 1
        close = own / wanted >= self.least
        for r, found in zip(row[close].tolist(), item[close].tolist(), strict=True):
            start, stop = int(rows[r]), int(rows[r + 1])
            counts = Counter(grams[start : stop - self.size + 1].tolist())
            common = (counts & self.counts[found]).total()
            similarity = common / (counts.total() + self.counts[found].total() - common)
            if similarity >= self.least:
                yield r, found, start, stop - start, similarity

    def _within_radius(self, prints: np.ndarray, length: np.ndarray) -> Iterator[tuple[int, int]]:
        pairs = []
        for block, (items, bounds) in enumerate(self.near):
            value = (prints >> np.uint64(16 * block) & np.uint64(0xFFFF)).astype(np.int64)
            count = bounds[value + 1] - bounds[value]
            for part in np.array_split(np.arange(len(prints)), max(1, int(count.sum()) >> 20)):
                n = count[part]
                window = np.repeat(part, n)
                item = items[np.arange(n.sum()) + np.repeat(bounds[value[part]] - np.cumsum(n) + n, n)]
                same = self.lengths[item] == length[window]
                window, item = window[same], item[same]
                near = np.bitwise_count(prints[window] ^ self.prints[item]) <= RADIUS
                pairs.append(np.stack((window[near], item[near])))
        yield from np.unique(np.concatenate(pairs, axis=1), axis=1).T.tolist()


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return tokens(*raw(pc.utf8_lower(texts)), LETTERS)


def contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id",
    item_text: str = "text", shingle_words: int = 5, min_similarity: float = 0.8, items_per_pass: int = ITEMS_PER_PASS,
) -> DataFrame:
    """``(id_col, item_id, similarity, first_word, n_words)``: one row per document
    row and benchmark item it contains, for the window most similar to the item.

    Words are runs of letters and digits, lower-cased. An item shorter than a
    shingle is one shingle of its own length. Items without a word (null, empty)
    match nothing, nor do null or empty texts; items that repeat match each.
    Documents without a match have no row; a null id stays null."""
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("bigint").alias("item"), F.col(item_text).alias("text")).filter("text IS NOT NULL")
    passes = max(1, -(-items.count() // items_per_pass))
    narrow = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    schema = f"`{id_col}` bigint, item_id bigint, similarity double, first_word bigint, n_words bigint"

    def one_pass(number: int) -> DataFrame:
        chosen = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number)
        shared = spark.sparkContext.broadcast([tuple(r) for r in chosen.collect()])

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hashes, bounds = _words(pa.array([t for _, t in shared.value], pa.string()))
            by_size: dict[int, list] = {}
            for (item, _), a, b in zip(shared.value, bounds, bounds[1:], strict=False):
                if b > a:
                    by_size.setdefault(min(shingle_words, int(b - a)), []).append((item, hashes[a:b]))
            groups = [Items(members, size, min_similarity) for size, members in by_size.items()]
            for batch in slices(batches, "text"):
                words, rows = _words(column(batch, "text"))
                best: dict[tuple[int, int, int], tuple] = {}
                for g, group in enumerate(groups):
                    for row, item, first, length, similarity in group.matches(words, rows):
                        value = (similarity, -(first - int(rows[row])), length)
                        best[row, g, item] = max(value, best.get((row, g, item), value))
                ids = batch.column(0).to_pylist()
                out = [(ids[r], groups[g].ids[i], s, -f, n) for (r, g, i), (s, f, n) in sorted(best.items())]
                names = [id_col, "item_id", "similarity", "first_word", "n_words"]
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
                columns = zip(*out, strict=True) if out else [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        return narrow.mapInArrow(found, schema)

    result = one_pass(0)
    for number in range(1, passes):
        result = result.unionByName(one_pass(number))
    return result


def without_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that contain a benchmark item. All columns stay."""
    keyed = docs.withColumn(ROW_KEY, row_key(docs))
    found = materialize(contaminated(keyed, benchmark, ROW_KEY, text_col).select(ROW_KEY).distinct())
    return keyed.join(broadcast_if_small(found, F.lit(1)), ROW_KEY, "left_anti").select(*docs.columns)
