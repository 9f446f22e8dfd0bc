"""SentencePiece encoding and decoding for BPE models with byte fallback.

The distinct words of a batch are laid end to end and indexed by a suffix
array. Every piece of the vocabulary is found in it by binary search, which
gives all its occurrences as one range. These occurrences are the edges of the
segmentation lattice: they are placed by start and length, and every word is
then relaxed from single characters by joining, again and again, the two
neighbours whose joint edge has the best score (the leftmost of equals). That
order of joining is what defines a BPE model's result, so the ids are those of
the original library; the path of best total score would differ.

Blanks stand for the model's word mark. A word mark written in the text itself
is encoded by its bytes, so that decoding returns every text exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.llm.chunks import distinct_chunks, gather
from innsight.llm.text import raw

MARK = "▁"
BATCH_BYTES = 1 << 18
"""Bytes of distinct words that one suffix array indexes."""
TEXT_BYTES = 4 << 20
"""Bytes of texts that are encoded at once."""
DECODED_IDS = 1 << 18
"""Ids that are decoded at once: about 25 MB of working memory."""
LONG_WORD = 200
_WORD = 8


class Pieces:
    def __init__(self, model: bytes):
        sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = sp.get_piece_size()
        self.score = np.array([sp.get_score(i) for i in range(size)])
        self.as_bytes = [b""] * size
        self.byte_id = np.zeros(256, np.int32)
        matched = []
        for i in range(size):
            piece = sp.id_to_piece(i)
            if sp.is_byte(i):
                self.as_bytes[i] = bytes([int(piece[1:-1], 16)])
                self.byte_id[self.as_bytes[i][0]] = i
            elif not (sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i)):
                self.as_bytes[i] = piece.replace(MARK, " ").encode()
                matched.append((i, len(piece)))
        self.ids, self.chars = np.array(matched, np.int64).reshape(-1, 2).T
        texts = [self.as_bytes[i] for i in self.ids]
        words = -(-max(map(len, texts), default=1) // _WORD)
        self.low, self.high = (
            np.array([list(t.ljust(words * _WORD, fill)) for t in texts], np.uint8).reshape(-1, words * _WORD).view(">u8").astype(np.uint64)
            for fill in (b"\x00", b"\xff")
        )
        self.reach = int(self.chars.max(initial=1)) + 1
        self.flat, self.bounds = raw(pa.array(self.as_bytes, pa.binary()))

    # --- matching -----------------------------------------------------------------

    def _edges(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Piece id by ``start * reach + characters``; 0 where no piece fits.
        ``ends``: for every byte, where its word ends."""
        size = len(data)
        padded = np.concatenate((data, np.zeros(_WORD, np.uint8)))
        here = np.arange(size)
        window = np.zeros(size, np.uint64)
        for j in range(_WORD):
            window = window << np.uint64(8) | np.where(here + j < ends, padded[j : size + j], 0).astype(np.uint64)
        order = np.argsort(window, kind="stable")
        rank = _ranks(window[order], order)
        step = _WORD
        while step < self.low.shape[1] * _WORD:  # suffixes are in order as far as any piece is long
            after = np.where(here + step < ends, rank[np.minimum(here + step, size - 1)], 0)
            both = rank * (size + 1) + after
            order = np.argsort(both, kind="stable")
            rank = _ranks(both[order], order)
            step *= 2
        first = _search(window, ends, order, self.low)
        last = _search(window, ends, order, self.high)
        found = last - first
        at = np.arange(found.sum()) + np.repeat(first - (np.cumsum(found) - found), found)
        table = np.zeros(size * self.reach, np.int32)
        table[order[at] * self.reach + np.repeat(self.chars, found)] = np.repeat(self.ids, found)
        return table

    # --- relaxing -----------------------------------------------------------------

    def _join(self, edge: np.ndarray, start: np.ndarray, chars: np.ndarray, word: np.ndarray):
        """Join neighbours in all words at once, one join per word and round."""
        done = []
        while len(start):
            joint = np.append(chars[:-1] + chars[1:], self.reach)
            fits = joint < self.reach
            fits[:-1] &= word[:-1] == word[1:]
            piece = np.where(fits, edge[start * self.reach + np.where(fits, joint, 0)], 0)
            score = np.where(piece > 0, self.score[piece], -np.inf)
            heads = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            best = np.repeat(np.maximum.reduceat(score, heads), np.diff(np.append(heads, len(word))))
            open_ = best > -np.inf
            left = np.flatnonzero(open_ & (score == best))
            left = left[np.concatenate(([True], word[left[1:]] != word[left[:-1]]))] if len(left) else left
            chars = chars.copy()
            chars[left] = joint[left]
            stays = np.ones(len(start), bool)
            stays[left + 1] = False
            done.append((start[~open_], chars[~open_]))
            start, chars, word = start[stays & open_], chars[stays & open_], word[stays & open_]
        starts = np.concatenate([d[0] for d in done] or [np.zeros(0, np.int64)])
        order = np.argsort(starts)
        return starts[order], np.concatenate([d[1] for d in done] or [np.zeros(0, np.int64)])[order]

    def _join_long(self, edge: np.ndarray, start: list[int]) -> list[tuple[int, int]]:
        """The same for one long word, with a heap of possible joins."""
        n = len(start)
        chars, before, after = [1] * n, list(range(-1, n - 1)), [*range(1, n), -1]
        heap: list[tuple[float, int, int, int]] = []

        def offer(i: int) -> None:
            j = after[i]
            if i >= 0 and j >= 0 and chars[i] + chars[j] < self.reach:
                piece = edge[start[i] * self.reach + chars[i] + chars[j]]
                if piece:
                    heapq.heappush(heap, (-self.score[piece], i, chars[i], chars[j]))

        for i in range(n):
            offer(i)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if j < 0 or chars[i] != a or chars[j] != b:
                continue
            chars[i], chars[j], after[i] = a + b, 0, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        return [(s, c) for s, c in zip(start, chars, strict=True) if c]

    def encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and their bounds."""
        _, offsets = raw(words)
        ids, sizes, at = [], [], 0
        while at < len(words):
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BATCH_BYTES, "right")) - 1)
            part = self._encode_batch(*raw(words.slice(at, end - at)))
            ids.append(part[0])
            sizes.append(part[1])
            at = end
        flat = np.concatenate(ids) if ids else np.zeros(0, np.int32)
        return flat, np.concatenate(([0], np.cumsum(np.concatenate(sizes)))) if sizes else np.zeros(1, np.int64)

    def _encode_batch(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.diff(offsets)
        edge = self._edges(data, np.repeat(offsets[1:], lengths))
        start = np.flatnonzero((data & 0xC0) != 0x80)
        word = np.repeat(np.arange(len(lengths)), lengths)[start]
        long_ = np.bincount(word, minlength=len(lengths)) > LONG_WORD
        short = ~long_[word]
        starts, chars = self._join(edge, start[short], np.ones(short.sum(), np.int64), word[short])
        if long_.any():
            more = [x for w in np.flatnonzero(long_) for x in self._join_long(edge, start[word == w].tolist())]
            starts = np.concatenate((starts, [s for s, _ in more]))
            chars = np.concatenate((chars, [c for _, c in more]))
            order = np.argsort(starts)
            starts, chars = starts[order], chars[order]
        piece = edge[starts * self.reach + chars]
        spread = np.where(piece > 0, 1, np.diff(np.append(starts, len(data))))  # a character without a piece: its bytes
        ids = np.repeat(piece, spread)
        by_byte = np.flatnonzero(ids == 0)
        within = np.arange(len(ids)) - np.repeat(np.cumsum(spread) - spread, spread)
        ids[by_byte] = self.byte_id[data[(np.repeat(starts, spread) + within)[by_byte]]]
        owner = np.repeat(np.arange(len(lengths)), lengths)[starts]
        return ids.astype(np.int32), np.bincount(owner, spread, len(lengths)).astype(np.int64)

    # --- texts --------------------------------------------------------------------

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of every text; null for null."""
        marked = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, pc.binary_join_element_wise(" ", texts, ""))
        words, index, rows = distinct_chunks(pc.fill_null(marked, ""))
        ids, ends = gather(*self.encode_words(words), index)
        return pa.ListArray.from_arrays(pa.array(ends[rows].astype(np.int32)), pa.array(ids), mask=pc.is_null(texts))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Texts of lists of ids. Bytes that form no character become U+FFFD."""
        filled = pc.fill_null(ids, pa.scalar([], ids.type))
        flat = filled.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.concatenate(([0], np.cumsum(pc.list_value_length(filled).to_numpy(zero_copy_only=False))))
        data, bounds = gather(self.flat, self.bounds, flat)
        whole, at = data.tobytes(), bounds[ends]
        texts = [whole[a:b].decode("utf-8", "replace") for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
        return pa.array([t.removeprefix(" ") for t in texts], pa.string(), mask=pc.is_null(ids).to_numpy(zero_copy_only=False))


def _ranks(ordered: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Dense ranks from 1 of values given in order."""
    rank = np.empty(len(order), np.int64)
    rank[order] = np.cumsum(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    return rank


def _search(window: np.ndarray, ends: np.ndarray, order: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """For every row of ``wanted``, how many suffixes sort before it."""
    low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(order))
    for _ in range(len(order).bit_length()):
        open_ = low < high
        middle = np.where(open_, (low + high) // 2, 0)
        at, same, less = order[middle], np.ones(len(wanted), bool), np.zeros(len(wanted), bool)
        stop = ends[at]
        for j in range(wanted.shape[1]):
            place = at + j * _WORD
            have = np.where(place < stop, window[np.minimum(place, len(window) - 1)], np.uint64(0))
            less |= same & (have < wanted[:, j])
            same &= have == wanted[:, j]
        low, high = np.where(open_ & less, middle + 1, low), np.where(open_ & ~less, middle, high)
    return low


def _applied(model_path: str, spark, method: str, out: str):
    with open(model_path, "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf(out)
    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = Pieces(shared.value)
        for array in arrays:
            if method == "encode":
                array = array.cast(pa.string())
                parts = _parts(array, pc.binary_length(array), TEXT_BYTES)
            else:
                parts = _parts(array, pc.list_value_length(array), DECODED_IDS)
            yield pa.concat_arrays([getattr(pieces, method)(part) for part in parts])

    return apply


def _parts(rows: pa.Array, sizes: pa.Array, limit: int) -> list[pa.Array]:
    """Runs of rows whose ``sizes`` add up to about ``limit``; at least one, if empty."""
    ends = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = np.flatnonzero(np.diff(ends // limit, prepend=0))
    bounds = sorted({0, *cuts.tolist(), len(rows)})
    return [rows.slice(a, b - a) for a, b in zip(bounds, bounds[1:], strict=False)] or [rows]


def encode_pieces(docs: DataFrame, text: Column, model_path: str, out_col: str = "token_ids") -> DataFrame:
    """``docs`` with the piece ids of ``text`` in ``out_col`` (replaced if it
    exists). Null texts give null, empty texts an empty list; whole texts are
    encoded, one long word without blanks included. ``model_path`` is a file that
    the driver can read; the model must be BPE with byte fallback and leave texts
    unnormalised."""
    return docs.withColumn(out_col, _applied(model_path, docs.sparkSession, "encode", "array<int>")(text))


def decode_pieces(docs: DataFrame, ids: Column, model_path: str, out_col: str = "text") -> DataFrame:
    """``docs`` with the texts that lists of piece ids stand for in ``out_col``."""
    return docs.withColumn(out_col, _applied(model_path, docs.sparkSession, "decode", "string")(ids))
