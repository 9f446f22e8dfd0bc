"""Removal of passages that already stand earlier in the corpus.

A byte goes if it lies in a string of ``length`` bytes that also starts earlier:
in a document with a smaller id, or further up in the same one.

Sorting all suffixes of a large corpus is out of reach, and needless, as most
text never repeats. So candidates are found first. Each string of ``length``
bytes is filed under its anchor, the stretch of ``ANCHOR`` bytes in it with the
smallest hash; equal strings have equal anchors in equal places. Neighbouring
strings with one anchor form a section.

* A section whose anchor occurs once in the corpus has no repeated string.
* Sections equal as a whole are kept once, as their earliest occurrence: all
  strings of the later ones start earlier.
* Different sections on one anchor may share some strings. They are cut into parts
  whose strings all hold a longer stretch around the anchor, and parts are compared
  where that stretch is equal. One that stands alone has no repeated string, and parts
  equal as a whole are again kept once. The rest is indexed by a suffix array, where
  equal strings are neighbours and the earliest of each run stays.

A stretch can stand in very many different parts (a line that all pages carry, with
other text around it). They are cut again, round a longer stretch each time, until one
suffix array can hold those that still meet. A part of one string always is equal as a
whole, so this ends, and few strings are ever looked at one by one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.llm.sizes import broadcast_if_small
from innsight.llm.suffixes import suffix_array
from innsight.llm.text import column, mix, prefix_hashes, raw, slices
from innsight.session import checkpoint_root

ANCHOR = 24
INDEXED = 1000
"""Most different parts that one suffix array holds."""
BLOCK = 1 << 18
_PLACE_BITS = 24
_PART_STRINGS = (25, 9, 3, 1)
"""Most strings of a part, each time that sections are cut."""


def _stored(df: DataFrame) -> DataFrame:
    """Write to the shared checkpoint folder as Parquet and read back."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/repeats-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def sections(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``(row, start, strings, anchor, content, inner)`` of all sections of a slice:
    ``strings`` strings begin at ``start`` and the bytes after it; ``anchor`` and
    ``content`` are hashes of the anchor and of the section, and ``inner`` is where
    the anchor stands in it. Several rows together must not exceed ``BLOCK`` bytes;
    one long row is cut by its own length, so a text always has the same sections."""
    width = length - ANCHOR + 1
    found = []
    row_of = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    for at in range(0, max(0, len(data) - length + 1), BLOCK):
        block = data[at : at + BLOCK + length - 1]
        row = row_of[at : at + len(block)]
        count = len(block) - length + 1
        sums, unscale = prefix_hashes(block)
        hashes = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * unscale[: len(block) - ANCHOR + 1])
        place = np.uint64((1 << _PLACE_BITS) - 1)
        least = (hashes & ~place) | np.arange(len(hashes), dtype=np.uint64)
        size = 1
        while 2 * size <= width:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        least = np.minimum(least[:count], least[width - size : width - size + count])
        anchor = (least & place).astype(np.int64)
        whole = row[:count] == row[length - 1 :]
        change = np.ones(count, bool)
        change[1:] = (anchor[1:] != anchor[:-1]) | (row[1:count] != row[: count - 1]) | (whole[1:] != whole[:-1])
        start = np.flatnonzero(change)
        stop = np.append(start[1:], count)
        start, stop = start[whole[start]], stop[whole[start]]
        inner = anchor[start] - start
        content = mix((sums[stop + length - 1] - sums[start]) * unscale[start] + inner.astype(np.uint64))
        found.append((row[start], at + start - offsets[row[start]], stop - start, hashes[anchor[start]], content, inner))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True)) if found else tuple(np.zeros(0, np.int64) for _ in range(6))


def _section_rows(docs: DataFrame, length: int) -> DataFrame:
    names = ["id", "version", "start", "strings", "inner", "anchor", "content"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BLOCK):
            row, start, strings, anchor, content, inner = sections(*raw(column(batch, "text")), length)
            ids = [batch.column(i).take(pa.array(row)) for i in (0, 1)]
            values = [start.astype(np.int32), strings.astype(np.int32), inner.astype(np.int32), anchor.view(np.int64), content.view(np.int64)]
            yield pa.RecordBatch.from_arrays([*ids, *map(pa.array, values)], names)

    return docs.mapInArrow(cut, "id bigint, version bigint, start int, strings int, inner int, anchor bigint, content bigint")


def repeated_strings(texts: list[bytes], order: list, length: int) -> list[tuple[int, int]]:
    """``(text, start)`` of every string of ``length`` bytes that stands in an
    earlier place too. ``order`` ranks the texts' places in the corpus."""
    joined, owner, first = [], [], []
    for i, text in enumerate(texts):
        first.append(len(joined))
        joined += [b + 1 for b in text]
        joined.append(0)
        owner += [i] * (len(text) + 1)
    whole = b"\0".join(texts)
    last = [f + len(t) - length for f, t in zip(first, texts, strict=True)]
    out, run, before = [], [], None

    def close() -> None:
        if len(run) > 1:
            places = [(*order[owner[p]][:2], order[owner[p]][2] + p - first[owner[p]], p) for p in run]
            earliest = min(places)[:3]
            out.extend((owner[p], p - first[owner[p]]) for *place, p in places if tuple(place) != earliest)

    for p in suffix_array(joined):
        if p <= last[owner[p]]:
            string = whole[p : p + length]
            if string != before:
                close()
                run, before = [], string
            run.append(p)
    close()
    return out


_FOUND = "id bigint, version bigint, start int, strings int"
_GROUP = ["anchor", "part", "stretch"]


def _index_parts(most: int, length: int):
    """Parts of one group, adjacent in a partition, to the strings that repeat. All
    strings hold the group's whole stretch, so one byte that no text has stands for it."""

    def repeated(rows: list[dict]) -> Iterator[tuple]:
        texts = []
        for r in rows:
            at = r["inner"] - r["part"] * most
            texts.append(r["text"][:at] + b"\xff" + r["text"][at + length - most + 1 :])
        for i, start in repeated_strings(texts, [(r["id"], 0, r["start"]) for r in rows], most):
            yield rows[i]["id"], rows[i]["version"], rows[i]["start"] + start, 1

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            out: list[tuple] = []
            for row in batch.to_pylist():
                if held and any(held[0][c] != row[c] for c in _GROUP):
                    out += repeated(held)
                    held = []
                held.append(row)
            yield _found(out)
        yield _found(list(repeated(held)) if held else [])

    return indexed


def _parts(sections: DataFrame, most: int, length: int) -> DataFrame:
    """Cut sections into parts of up to ``most`` strings. Strings are told apart by how
    far into them the anchor stands, so equal strings fall into equal parts. ``stretch``
    is a hash of what all strings of such a part share."""
    part = F.explode(F.expr(f"sequence((inner - strings + 1) DIV {most}, inner DIV {most})")).alias("part")
    ranges = sections.select("*", part).withColumns(
        {"low": F.expr(f"greatest(0, inner - part * {most} - {most - 1})"), "high": F.expr(f"least(strings - 1, inner - part * {most})")}
    )
    return ranges.select(
        *("id", "version", "anchor", "part"),
        F.expr(f"xxhash64(substring(text, inner - part * {most} + 1, {length - most + 1}))").alias("stretch"),
        F.expr("start + low").alias("start"),
        F.expr("high - low + 1").alias("strings"),
        F.expr("inner - low").alias("inner"),
        F.expr(f"substring(text, low + 1, high - low + {length})").alias("text"),
    ).withColumn("content", F.xxhash64("inner", "text"))


def _shared_strings(sections: DataFrame, length: int) -> DataFrame:
    """Strings of different sections that stand in an earlier one too."""
    found = []
    for most in _PART_STRINGS:
        parts = _parts(sections, most, length)
        place = F.min(F.struct("id", "start", "version", "strings", "inner")).alias("first")
        distinct = _stored(parts.groupBy(*_GROUP, "content").agg(place, F.count("*").alias("copies"), F.first("text").alias("text")))
        several = distinct.filter("copies > 1").select(*_GROUP, "content", "first")
        later = parts.drop("text").join(several, [*_GROUP, "content"]).filter("struct(id, start) > struct(first.id, first.start)")
        found.append(later.select("id", "version", "start", "strings"))

        groups = _stored(distinct.groupBy(*_GROUP).agg(F.count("*").alias("texts")).filter("texts > 1"))
        meeting = distinct.join(groups, _GROUP).select(*_GROUP, "texts", "first.*", "text")
        near = meeting.filter(F.col("texts") <= INDEXED).drop("texts").repartition(*_GROUP).sortWithinPartitions(*_GROUP)
        found.append(near.mapInArrow(_index_parts(most, length), _FOUND))
        if groups.filter(F.col("texts") > INDEXED).isEmpty():
            break
        sections = _stored(meeting.filter(F.col("texts") > INDEXED).drop("texts", "part", "stretch"))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def _found(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * 4
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["id", "version", "start", "strings"])


def _section_texts(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """Chosen sections with their texts."""
    fields = F.struct("start", "strings", "inner", "anchor")
    lists = _stored(wanted.groupBy("id", "version").agg(F.collect_list(fields).alias("sections")))
    joined = docs.join(broadcast_if_small(lists, 4 * F.size("sections")), ["id", "version"])
    each = joined.select("id", "version", F.col("text").cast("binary").alias("whole"), F.explode("sections").alias("s"))
    part = F.substring(F.col("whole"), F.col("s.start") + 1, F.col("s.strings") - 1 + length)
    return each.select("id", "version", "s.*", part.alias("text"))


def repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """``(id, version, start, strings)``: runs of strings that also start earlier.
    ``docs`` has ``id``, ``version`` and ``text``."""
    place = F.struct("id", "start").alias("place")
    rows = _section_rows(docs, length)
    anchors = _stored(
        rows.groupBy("anchor")
        .agg(F.count("*").alias("n"), F.min(place).alias("first"), (F.min("content") != F.max("content")).alias("mixed"))
        .filter("n > 1")
        .drop("n")
    )
    shared = _stored(rows.join(anchors, "anchor").filter("mixed OR struct(id, start) > first"))
    later = shared.filter("NOT mixed").select("id", "version", "start", "strings")

    # Different sections on one anchor: the earliest of equal ones stands for all.
    mixed = shared.filter("mixed").drop("first", "mixed")
    contents = _stored(mixed.groupBy("anchor", "content").agg(F.min(F.struct("id", "start", "version", "strings", "inner")).alias("first")))
    copies = mixed.join(contents, ["anchor", "content"]).filter("struct(id, start) > struct(first.id, first.start)")
    texts = _stored(_section_texts(docs, contents.select("anchor", "first.*"), length))
    return later.unionAll(copies.select(*later.columns)).unionAll(_shared_strings(texts, length))


def merge_spans(owner: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unions of overlapping or touching ``[start, stop)`` of each owner, in order."""
    order = np.lexsort((start, owner))
    owner, start, stop = owner[order], start[order], stop[order]
    base = owner * (int(stop.max(initial=0)) + 2)
    reach = np.maximum.accumulate(base + stop) if len(stop) else stop
    opens = np.ones(len(start), bool)
    opens[1:] = base[1:] + start[1:] > reach[:-1]
    heads = np.flatnonzero(opens)
    tails = np.append(heads[1:], len(start))[: len(heads)] - 1
    return owner[heads], start[heads], reach[tails] - base[heads]


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """``(id_col, n_bytes, kept, spans)`` for every row: the bytes of the text that
    stay, end to end, and the runs ``(start, stop)`` that go.

    A null text is an empty one; texts under ``length`` bytes stay whole. Strings
    are judged on the input, also where they overlap, and never run over into
    another text. Rows that share an id are versions of one document: of equal
    strings at one place in several versions none is earlier. Rows without an id
    come after all others. ``length`` is at least 32. Other columns are not read."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).cast("bigint").alias("own"), text.alias("text"))
    keyed = keyed.withColumn("id", F.coalesce("own", F.lit((1 << 63) - 1)))
    repeated = _stored(keyed.groupBy("id").count().filter("count > 1").select("id", F.lit(True).alias("several")))
    versions = keyed.join(broadcast_if_small(repeated, F.lit(1)), "id", "left")
    rows = versions.withColumn("version", F.when(F.col("several"), F.xxhash64("text")).otherwise(F.lit(0)))
    narrow = rows.select("id", "version", "text").filter(F.octet_length("text") >= length)

    ends = F.struct("start", (F.col("start") + F.col("strings") - 1 + length).alias("stop"))
    found = repeated_spans(narrow, length).groupBy("id", "version").agg(F.collect_set(ends).alias("parts"))

    @F.arrow_udf("array<struct<start: int, stop: int>>")
    def merged(parts: pa.Array) -> pa.Array:
        sizes = np.diff(parts.offsets.to_numpy())
        flat = parts.flatten()
        values = (flat.field(i).to_numpy().astype(np.int64) for i in (0, 1))
        owner, start, stop = merge_spans(np.repeat(np.arange(len(parts)), sizes), *values)
        bounds = np.searchsorted(owner, np.arange(len(parts) + 1)).astype(np.int32)
        fields = pa.StructArray.from_arrays([pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32))], ["start", "stop"])
        return pa.ListArray.from_arrays(pa.array(bounds), fields)

    spans = _stored(found.select("id", "version", merged("parts").alias("spans")))
    joined = rows.join(broadcast_if_small(spans, 2 * F.size("spans")), ["id", "version"], "left")
    data, none = F.col("text").cast("binary"), F.array().cast("array<struct<start: int, stop: int>>")

    @F.arrow_udf("binary")
    def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for content, gone in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            edges = [0, *(e for s in gone for e in (s["start"], s["stop"])), len(content)]
            out.append(b"".join(content[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
        return pa.array(out, pa.binary())

    kept = F.when(F.col("spans").isNull(), data).otherwise(without(data, F.coalesce("spans", none)))
    return joined.select(F.col("own").alias(id_col), F.octet_length(data).cast("bigint").alias("n_bytes"), kept.alias("kept"), F.coalesce("spans", none).alias("spans"))
