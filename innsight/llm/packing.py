"""Documents as token ids, packed into rows of fixed length for training.

Documents are packed where they lie, without a shuffle: each task gathers
documents up to a bounded number of tokens and packs these by best fit,
longest first. A segment tree over the possible free lengths finds the fullest
row that still has room in a logarithmic number of steps. A document longer
than a row is cut into full rows and a rest, so nothing is lost; the segments
of a document carry their order.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.chunks import distinct_chunks, gather
from innsight.llm.text import column, slices

GROUP_TOKENS = 4 << 20
"""Tokens that a task gathers before it packs them."""

# How the vocabularies used here cut a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SCHEMA = "ids binary, segment_ends array<int>, position_resets array<int>, doc_ids array<bigint>, parts array<int>"


def load_encoding(ranks: bytes) -> tiktoken.Encoding:
    """A byte-level BPE from a rank file: one base64 token and its id per line."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks={base64.b64decode(t): int(i) for t, i in pairs}, special_tokens={}
    )


def encode_batch(encoding: tiktoken.Encoding, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts end to end, ``end_id`` after each, and their bounds."""
    words, index, rows = distinct_chunks(texts)
    coded = [encoding.encode_ordinary(w) for w in words.cast(pa.string()).to_pylist()]
    bounds = np.concatenate(([0], np.cumsum(np.fromiter(map(len, coded), np.int64, len(coded)))))
    flat = np.fromiter((i for c in coded for i in c), np.int32, bounds[-1])
    ids, ends = gather(flat, bounds, index)
    ends = ends[rows]
    return np.insert(ids, ends[1:], end_id), ends + np.arange(len(ends))


class Rooms:
    """Open rows by free length. A segment tree marks which lengths occur."""

    def __init__(self, length: int):
        self.size = 1 << length.bit_length()
        self.some = [False] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(length + 1)]

    def _mark(self, free: int) -> None:
        at = free + self.size
        self.some[at] = bool(self.rows[free])
        while at > 1:
            at //= 2
            self.some[at] = self.some[2 * at] or self.some[2 * at + 1]

    def put(self, free: int, row: int) -> None:
        self.rows[free].append(row)
        if len(self.rows[free]) == 1:
            self._mark(free)

    def take(self, need: int) -> tuple[int, int] | None:
        """The open row with the least free length of at least ``need``."""
        at = need + self.size
        while not self.some[at]:
            while at & 1:  # a right child: nothing further right below its parent
                at //= 2
            if at == 0:
                return None
            at += 1
        while at < self.size:
            at = 2 * at if self.some[2 * at] else 2 * at + 1
        free = at - self.size
        row = self.rows[free].pop()
        if not self.rows[free]:
            self._mark(free)
        return free, row


def best_fit(sizes: Iterable[int], length: int) -> list[list[int]]:
    """Rows of item numbers, each of total size up to ``length``: longest items
    first, each into the fullest row that has room."""
    sizes = list(sizes)
    rooms, rows = Rooms(length), []
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        free, row = rooms.take(sizes[item]) or (length, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(item)
        if free > sizes[item]:
            rooms.put(free - sizes[item], row)
    return rows


def pack(doc_ids: list, ids: np.ndarray, bounds: np.ndarray, length: int, fill_id: int, kind: type) -> pa.RecordBatch:
    """Pack documents (``ids[bounds[i]:bounds[i + 1]]``) into rows."""
    count = -(-np.diff(bounds) // length)
    owner = np.repeat(np.arange(len(doc_ids)), count)
    part = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    start = bounds[owner] + part * length
    size = np.minimum(bounds[owner + 1] - start, length)
    rows = best_fit(size.tolist(), length)
    matrix = np.full((len(rows), length), fill_id, kind)
    out = []
    for line, items in zip(matrix, rows, strict=True):
        ends = np.cumsum(size[items]).tolist()
        for item, end in zip(items, ends, strict=True):
            line[end - size[item] : end] = ids[start[item] : start[item] + size[item]]
        out.append((line.tobytes(), ends, [0, *ends[:-1]], [doc_ids[o] for o in owner[items]], part[items].tolist()))
    kinds = (pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int32()))
    columns = list(zip(*out, strict=True)) or [()] * 5
    names = [field.split()[0] for field in SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def pack_documents(
    docs: DataFrame, id_col: str, text_col: str, ranks_path: str, end_id: int, length: int = 2048, group_tokens: int = GROUP_TOKENS
) -> DataFrame:
    """Rows of ``length`` token ids, one record each:

    * ``ids``: the row as little-endian 16-bit numbers (32-bit if ``end_id`` needs
      them), so the records of a file form a matrix;
    * ``segment_ends``: cumulative lengths of its segments; what follows the last
      is filled with ``end_id``;
    * ``position_resets``: where position ids start again from 0;
    * ``doc_ids`` and ``parts``: each segment's document and place in it.

    Every document ends with ``end_id``; a null or empty text is that id alone. A
    document over ``length`` fills rows and leaves a rest. Null ids and repeated
    rows are packed like others. ``ranks_path`` is a file that the driver can read."""
    with open(ranks_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    kind = np.uint16 if end_id < 1 << 16 else np.uint32

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(shared.value)
        doc_ids: list = []
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> pa.RecordBatch:
            sizes = np.concatenate([np.diff(b) for _, b in held])
            bounds = np.concatenate(([0], np.cumsum(sizes)))
            return pack(doc_ids, np.concatenate([i for i, _ in held]), bounds, length, end_id, kind)

        for batch in slices(batches, "text"):
            doc_ids += batch.column(0).to_pylist()
            ids, bounds = encode_batch(encoding, column(batch, "text"), end_id)
            held.append((ids.astype(kind), bounds))
            if sum(len(i) for i, _ in held) >= group_tokens:
                yield flush()
                doc_ids, held = [], []
        if held:
            yield flush()

    narrow = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(packed, SCHEMA)


def unpack_documents(packed: DataFrame, ranks_path: str, end_id: int) -> DataFrame:
    """``(doc_id, text)`` of every packed document, from its segments. Documents
    need distinct ids to be told apart; a null id is one document."""
    with open(ranks_path, "rb") as file:
        shared = packed.sparkSession.sparkContext.broadcast(file.read())
    kind = np.uint16 if end_id < 1 << 16 else np.uint32
    start = F.element_at("position_resets", F.col("at") + 1) * kind().itemsize
    stop = F.element_at("segment_ends", F.col("at") + 1) * kind().itemsize
    segments = packed.select("*", F.posexplode("doc_ids").alias("at", "doc_id")).select(
        "doc_id", F.struct(F.element_at("parts", F.col("at") + 1).alias("part"), F.substring(F.col("ids"), start + 1, stop - start).alias("ids")).alias("s")
    )
    whole = segments.groupBy("doc_id").agg(F.sort_array(F.collect_list("s")).alias("segments"))

    @F.arrow_udf("string")
    def text(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = load_encoding(shared.value)
        for array in arrays:
            ids = [np.frombuffer(b"".join(parts), kind)[:-1].tolist() for parts in array.to_pylist()]
            yield pa.array([encoding.decode(i) for i in ids], pa.string())

    return whole.select("doc_id", text(F.col("segments.ids")).alias("text"))
