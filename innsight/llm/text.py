"""Text columns as byte arrays, for the steps that work on Arrow batches.

Rows of a batch lie end to end in one byte buffer, so numpy handles all texts
of a batch at once. Batches are cut into slices of bounded size first: memory
follows the slice (or the one longest text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 4 << 20
ROW_KEY = "_row_key"


def row_key(df: DataFrame) -> Column:
    """A hash of the whole row, for tables whose ids may be null or repeat."""
    return F.xxhash64(*(F.col(f"`{c}`") for c in df.columns))


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    """A text column as string, nulls read as empty texts."""
    found = batch.column(batch.schema.get_field_index(name))
    return pc.fill_null(found.cast(pa.string()), "")


def raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(data, offsets)``: the UTF-8 bytes of all rows end to end; row ``i`` is
    ``data[offsets[i]:offsets[i + 1]]``."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, starts, values = texts.buffers()
    offsets = np.frombuffer(starts, np.int32, len(texts) + 1, texts.offset * 4).astype(np.int64)
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], name: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows of about ``limit`` text bytes; a longer
    text forms a slice of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = raw(column(batch, name))
        at = 0
        while at < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1
            end = min(batch.num_rows, max(end, at + 1))
            yield batch.slice(at, end - at)
            at = end


_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_VALUE = np.random.default_rng(64).integers(0, 1 << 64, 256, np.uint64)

# Byte classes: 0 separates, runs of any other class form a token.
LETTERS = np.zeros(256, np.uint8)
LETTERS[[b for b in range(128) if chr(b).isalnum()]] = 1
LETTERS[128:] = 1
MARKS = LETTERS.copy()
MARKS[[b for b in range(33, 127) if not chr(b).isalnum()]] = 2


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all their bits depend on each other."""
    values = (values ^ values >> np.uint64(32)) * _MULTIPLIER
    values = (values ^ values >> np.uint64(29)) * _INVERSE
    return values ^ values >> np.uint64(32)


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(sums, unscale)``: the hash of ``data[a:b]`` is
    ``mix((sums[b] - sums[a]) * unscale[a])``, equal for equal bytes."""
    power = np.cumprod(np.full(len(data) + 1, _MULTIPLIER))
    unscale = np.cumprod(np.full(len(data) + 1, _INVERSE))
    return np.concatenate((np.zeros(1, np.uint64), np.cumsum(_VALUE[data] * power[:-1]))), unscale


def tokens(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, rows)`` of the tokens of all rows in order; row ``i`` has the
    tokens from ``rows[i]`` to ``rows[i + 1]``."""
    kind = classes[data]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[offsets] = True
    bounds = np.flatnonzero(edge)
    token = kind[bounds[:-1]] > 0
    starts, ends = bounds[:-1][token], bounds[1:][token]
    sums, unscale = prefix_hashes(data)
    return mix((sums[ends] - sums[starts]) * unscale[starts]), np.searchsorted(starts, offsets)
