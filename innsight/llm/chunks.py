"""Texts cut into words with the blanks before them, each distinct one kept once.

Tokenizers never join the end of a word to the blank after it, so a text's
tokens are those of its chunks in order, and a chunk that repeats in a batch
needs encoding once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from innsight.llm.text import raw


def distinct_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """``(chunks, index, rows)``: row ``i`` is the concatenation of
    ``chunks[index[j]]`` for ``j`` from ``rows[i]`` to ``rows[i + 1]``.

    A chunk begins at a blank whose preceding character is certain not to be
    white space: a visible ASCII character or a letter of two UTF-8 bytes."""
    data, offsets = raw(texts)
    if not len(data):
        return pa.array([], pa.binary()), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    before = np.concatenate(([0], data[:-1]))
    lead = np.concatenate(([0, 0], data[:-2]))[: len(data)]
    solid = ((before > 0x20) & (before < 0x7F)) | ((before >= 0x80) & (lead >= 0xC3) & (lead < 0xE0))
    begins = (data == 0x20) & solid
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(begins)
    bounds = np.append(starts, len(data)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)


def gather(values: np.ndarray, bounds: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``values[bounds[i]:bounds[i + 1]]`` for every ``i`` of
    ``index``; returns the result and the bounds of its parts."""
    sizes = np.diff(bounds)[index]
    ends = np.concatenate(([0], np.cumsum(sizes)))
    at = np.arange(ends[-1]) + np.repeat(bounds[:-1][index] - ends[:-1], sizes)
    return values[at], ends
