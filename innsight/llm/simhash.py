"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint takes, for each of 64 bits, the majority over the
XXH64 hashes of its word shingles. Documents link when their fingerprints
differ in few bits, and linked documents form groups, directly or through
others.

The 64 bits are cut into three blocks more than the largest distance. Two
fingerprints within that distance agree on at least three whole blocks, so
they meet under one of the keys made of three blocks. Within a key they are
compared bit-sliced: the fingerprints of 64 candidates are stored as 64
vertical bit planes, one machine word updates 64 distances at once through
carry-save counters, and a word is abandoned once all its distances exceed the
limit. A key shared by very many fingerprints is dealt out in pairs of chunks,
so no task holds more than two chunks of it. Each comparison passes on a
spanning forest of the links found, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.llm.text import ROW_KEY, column, row_key
from innsight.operators.components import connected_components
from innsight.session import materialize

SEED = 42
CHUNK = 4096
"""Most fingerprints of one key that are compared in one place with another chunk."""

_PIECE = 1 << 16
_FULL = np.uint64(0xFFFFFFFFFFFFFFFF)


def simhash(text: bytes, shingle_words: int) -> int:
    """Fingerprint of a text: A-Z lower-cased, words cut at ASCII white space,
    shingles joined by one space. Fewer words than a shingle: the whole
    sequence is the only shingle. No word: zero."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    k = min(shingle_words, len(words))
    first, last = starts[: len(words) - k + 1], ends[k - 1 :] - 1
    counts = np.zeros(64, np.int64)
    for at in range(0, len(first), _PIECE):
        spans = zip(first[at : at + _PIECE].tolist(), last[at : at + _PIECE].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    bits = np.packbits(counts * 2 > len(first), bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``(id, fingerprint)`` for every row; a null text counts as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = column(batch, "text").cast(pa.binary())
            prints = pa.array([simhash(x.as_py(), shingle_words) for x in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], ["id", "fingerprint"])

    narrow = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return narrow.mapInArrow(hashed, "id bigint, fingerprint bigint")


def block_masks(max_distance: int) -> list[int]:
    """Bit masks such that two 64-bit values within ``max_distance`` agree under
    at least one."""
    edges = np.linspace(0, 64, max_distance + 4).astype(int).tolist()
    blocks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(blocks, 3)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _planes(values: np.ndarray) -> np.ndarray:
    """Bit ``k`` of 64 consecutive values as one word: ``(64, blocks)``."""
    padded = np.zeros(-(-len(values) // 64) * 64, np.uint64)
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little")
    packed = np.packbits(bits.transpose(2, 0, 1), axis=2, bitorder="little")
    return np.ascontiguousarray(packed).view(np.uint64)[:, :, 0]


def _hits(values: np.ndarray, last: np.ndarray, planes: np.ndarray, rows: np.ndarray, limit: int):
    """Compare each of ``rows`` with the later members of its group (which ends
    before ``last``), 64 at a time; returns index pairs within ``limit`` bits."""
    first_block, blocks = (rows + 1) // 64, (last[rows] - 1) // 64 - (rows + 1) // 64 + 1
    query = np.repeat(rows, blocks)
    block = np.arange(len(query)) - np.repeat(np.cumsum(blocks) - blocks, blocks) + np.repeat(first_block, blocks)
    before = np.clip(query + 1 - block * 64, 0, 63).astype(np.uint64)
    after = np.clip(last[query] - block * 64, 1, 64).astype(np.uint64)
    wanted = (_FULL << before) & (_FULL >> (np.uint64(64) - after))
    over = ~wanted
    width = max(1, limit.bit_length())
    preset = (1 << width) - 1 - limit  # counters then overflow just beyond the limit
    counters = [np.full(len(query), _FULL if preset >> i & 1 else 0, np.uint64) for i in range(width)]
    for k in range(64):
        flip = np.uint64(0) - (values[query] >> np.uint64(k) & np.uint64(1))
        carry = planes[k][block] ^ flip
        for i, counter in enumerate(counters):
            counters[i], carry = counter ^ carry, counter & carry
        over |= carry
        if k % 8 == 7:
            alive = over != _FULL
            if 2 * np.count_nonzero(alive) < len(alive):
                query, block, over = query[alive], block[alive], over[alive]
                counters = [c[alive] for c in counters]
    found = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    lane, bit = np.nonzero(found)
    return query[lane], block[lane] * 64 + bit


def spanning_links(groups: np.ndarray, values: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join, within each group, every two values that a chain of
    distances up to ``limit`` joins. Equal ``groups`` are adjacent."""
    starts = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1])))
    sizes = np.diff(np.append(starts, len(groups)))
    last = np.repeat(starts + sizes, sizes)
    root = np.arange(len(values))
    planes = _planes(values)
    rows = np.flatnonzero(last - root > 1)
    lanes = np.cumsum((last[rows] - rows) // 64 + 2)
    at = 0
    while at < len(rows):
        end = max(at + 1, int(np.searchsorted(lanes, (lanes[at - 1] if at else 0) + (1 << 15))))
        a, b = _hits(values, last, planes, rows[at:end], limit)
        at = end
        while True:
            ra, rb = root[a], root[b]
            open_ = ra != rb
            if not open_.any():
                break
            a, b, ra, rb = a[open_], b[open_], ra[open_], rb[open_]
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while (root[root] != root).any():
                root = root[root]
    child = np.flatnonzero(root != np.arange(len(root)))
    return values[root[child]], values[child]


def _compare(limit: int):
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None

        def links(table: pa.Table) -> pa.RecordBatch:
            cell = np.stack([table.column(c).to_numpy() for c in ("mask", "key", "cell")])
            change = np.concatenate(([0], np.cumsum((cell[:, 1:] != cell[:, :-1]).any(0))))
            a, b = spanning_links(change, table.column("fingerprint").to_numpy().view(np.uint64), limit)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            cell = np.stack([table.column(c).to_numpy() for c in ("mask", "key", "cell")])
            open_from = int(np.argmax((cell == cell[:, -1:]).all(0))) if len(table) else 0
            held = table.slice(open_from)  # the last group may go on in the next batch
            if open_from:
                yield links(table.slice(0, open_from))
        if held is not None and len(held):
            yield links(held)

    return compared


def near_links(prints: DataFrame, max_distance: int, chunk: int = CHUNK) -> DataFrame:
    """Links ``(a, b)`` between distinct values of ``fingerprint`` whose chains
    join the same values as all pairs within ``max_distance`` bits do."""
    masks = block_masks(max_distance)
    keys = F.array(
        *[
            F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("key"))
            for i, m in enumerate(masks)
        ]
    )
    keyed = prints.select("fingerprint", F.explode(keys).alias("k")).select("fingerprint", "k.mask", "k.key")
    shared = (
        keyed.groupBy("mask", "key")
        .count()
        .filter(F.col("count") > 1)
        .withColumn("chunks", F.ceil(F.col("count") / chunk).cast("int"))
        .drop("count")
    )
    own: Column = F.pmod(F.xxhash64("fingerprint"), F.col("chunks")).cast("int")
    cells = F.transform(
        F.sequence(F.lit(0), F.col("chunks") - 1),
        lambda other: F.least(other, F.col("own")) * F.col("chunks") + F.greatest(other, F.col("own")),
    )
    dealt = (
        keyed.join(shared, ["mask", "key"])
        .withColumn("own", own)
        .select("mask", "key", F.explode(cells).alias("cell"), "fingerprint")
        .repartition("mask", "key", "cell")
        .sortWithinPartitions("mask", "key", "cell")
    )
    return dealt.mapInArrow(_compare(max_distance), "a bigint, b bigint").distinct()


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (64-bit) and
    ``component_id``, the smallest id that links reach, itself included.

    Null and blank texts have fingerprint zero and link like any other. A row
    without an id keeps its row and gets its group's smallest id (null if no
    member has one); repeated rows stay repeated. Other columns are not read.
    No rows in, no rows out."""
    printed = materialize(fingerprints(docs, id_col, text_col, shingle_words))
    least = printed.groupBy("fingerprint").agg(F.min("id").alias("least"))
    links = near_links(least.select("fingerprint"), max_distance)
    ends = links.select(F.explode(F.array("a", "b")).alias("node"), F.col("b").alias("ident"))
    joined = connected_components(ends, "node", "ident").withColumnRenamed("node", "fingerprint")
    moved = joined.join(least, "fingerprint").groupBy("component").agg(F.min("least").alias("component_id"))
    linked = joined.join(moved, "component").select("fingerprint", "component_id")
    classes = least.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "least").alias("component_id")
    )
    # Stored, so that Spark can split the join of a text that is there very often.
    return printed.join(materialize(classes), "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the smallest
    ``id_col``, a row without an id only if no other has one. All columns stay."""
    keyed = docs.withColumn(ROW_KEY, row_key(docs))
    groups = near_duplicate_groups(keyed, ROW_KEY, text_col, shingle_words, max_distance)
    ids = keyed.select(ROW_KEY, F.struct(F.col(id_col).isNull(), F.col(id_col), F.col(ROW_KEY)).alias("_order"))
    first = groups.join(ids, ROW_KEY).groupBy("component_id").agg(F.min("_order").getField(ROW_KEY).alias(ROW_KEY))
    return keyed.join(first.select(ROW_KEY), ROW_KEY, "left_semi").distinct().select(*docs.columns)
