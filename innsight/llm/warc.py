"""Web archives (WARC) and a fixity audit of their replicas.

An archive is a table of records: ``file``, ``offset`` of the record in it and
``record``, its exact bytes. ``archive_pages`` makes one from web pages and
``read_warc`` reads one from WARC files.

The audit hashes every record, then ranges of offsets, then ranges of ranges, up
to one root per file: a Merkle tree. Two replicas are compared by their roots
first; below a node that agrees nothing is looked at, so the work after hashing
follows the damage, not the archive.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innsight.session import materialize

RANGE_BYTES = 1 << 20
FAN_OUT = 16
_SCHEMA = "file string, offset bigint, record binary"


def _record(url: Column, date: Column, payload: Column) -> Column:
    """A resource record: headers, an empty line, the payload, two line ends."""
    name = F.concat(F.lit("<urn:sha1:"), F.sha1(F.concat(url.cast("binary"), payload)), F.lit(">"))
    header = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: "), name, F.lit("\r\nWARC-Date: "), date,
        F.lit("\r\nWARC-Target-URI: "), url, F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(payload).cast("string"), F.lit("\r\n\r\n"),
    )
    return F.concat(header.cast("binary"), payload, F.lit("\r\n\r\n").cast("binary"))


def archive_pages(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", date: str = "1970-01-01T00:00:00Z",
    file_bytes: int = 32 << 20,
) -> DataFrame:
    """Archive of web pages, in files of about ``file_bytes``. A null address or
    page is written as an empty one; rows keep the order of their ids in a file."""
    texts = pages.select(
        F.col(id_col).alias("id"), F.coalesce(F.regexp_replace(url_col, r"\s", "%20"), F.lit("")).alias("url"),
        F.coalesce(html_col, F.lit("")).cast("binary").alias("html"),
    )
    total = texts.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    files = total // file_bytes + 1
    number = F.pmod(F.xxhash64("id", "url"), F.lit(files))
    records = texts.select("id", F.format_string("pages-%06d.warc", number).alias("file"), _record(F.col("url"), F.lit(date), F.col("html")).alias("record"))
    before = Window.partitionBy("file").orderBy("id", "record").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.octet_length("record").cast("bigint")).over(before), F.lit(0))
    return records.select("file", offset.alias("offset"), "record")


def split_records(content: bytes) -> Iterator[tuple[int, bytes]]:
    """``(offset, bytes)`` of every record of a WARC file. In a compressed file a
    record is a gzip member: its offset is the member's, its bytes are unpacked.
    What can't be read as a record is returned as one, up to the end."""
    at = 0
    while at < len(content):
        if content[at : at + 2] == b"\x1f\x8b":
            unpack = zlib.decompressobj(31)
            try:
                record = unpack.decompress(content[at:])
            except zlib.error:
                yield at, content[at:]
                return
            yield at, record
            at = len(content) - len(unpack.unused_data)
            continue
        body = content.find(b"\r\n\r\n", at) + 4
        lengths = [h for h in content[at:body].lower().split(b"\r\n") if h.startswith(b"content-length:")]
        if body < 4 or not lengths or not lengths[0][15:].strip().isdigit():
            yield at, content[at:]
            return
        end = body + int(lengths[0][15:]) + 4
        yield at, content[at:end]
        at = end


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of the WARC files under ``path``; a file is read by one task, as
    archives keep their files to a gigabyte or so. ``file`` is the file's name."""

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                for offset, record in split_records(content.as_py()):
                    columns = [pa.array([name]), pa.array([offset]), pa.array([record], pa.binary())]
                    yield pa.RecordBatch.from_arrays(columns, ["file", "offset", "record"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc*").load(path)
    return files.select(F.element_at(F.split("path", "/"), -1), "content").mapInArrow(parsed, _SCHEMA)


def merkle_tree(records: DataFrame, levels: int, range_bytes: int = RANGE_BYTES, fan_out: int = FAN_OUT) -> DataFrame:
    """``(file, level, node, digest)``. Level 0 holds records (``node`` is the
    offset), level 1 ranges of ``range_bytes``, each further level ``fan_out``
    ranges of the one below; at ``levels`` a file is a single node."""
    name = F.coalesce("file", F.lit("")).alias("file")
    hashed = records.select(name, F.coalesce("offset", F.lit(-1)).alias("node"), F.sha2(F.coalesce("record", F.lit("").cast("binary")), 256).alias("digest"))
    copies = hashed.groupBy("file", "node", "digest").count()  # a record given twice differs from one given once
    leaf = F.sha2(F.array_join(F.sort_array(F.collect_list(F.concat("digest", F.lit("x"), "count"))), ","), 256)
    level = materialize(copies.groupBy("file", "node").agg(leaf.alias("digest")).withColumn("level", F.lit(0)))
    tree = level
    for number in range(1, levels + 1):
        width = range_bytes if number == 1 else fan_out
        node = F.lit(0) if number == levels else F.floor(F.col("node") / width)
        children = F.sort_array(F.collect_list(F.struct("node", "digest")))
        joined = F.array_join(F.transform(children, lambda c: F.concat(c["node"], F.lit(":"), c["digest"])), ",")
        level = level.select("file", node.alias("parent"), "node", "digest").groupBy("file", "parent").agg(F.sha2(joined, 256).alias("digest"))
        level = level.select("file", F.col("parent").alias("node"), "digest", F.lit(number).alias("level"))
        tree = tree.unionByName(level)
    return tree


def audit_replicas(first: DataFrame, second: DataFrame, range_bytes: int = RANGE_BYTES, fan_out: int = FAN_OUT) -> DataFrame:
    """``(file, offset, problem)`` for every record that the replicas do not share:
    ``changed``, ``missing`` (from the second) or ``extra`` (only there).

    No rows if the replicas agree. A null file, offset or record counts as an
    empty name, as offset -1 and as no bytes. If a record changed its length, the
    records after it stand elsewhere and are reported too."""
    reach = max(r.agg(F.max("offset")).first()[0] or 0 for r in (first, second))
    levels = 2
    while range_bytes * fan_out ** (levels - 2) <= reach:
        levels += 1
    trees = [materialize(merkle_tree(r, levels, range_bytes, fan_out)) for r in (first, second)]
    differing: DataFrame | None = None
    for number in range(levels, -1, -1):
        sides = [t.filter(F.col("level") == number).select("file", "node", F.col("digest").alias(f"digest{i}")) for i, t in enumerate(trees)]
        if differing is not None:
            width = range_bytes if number == 0 else fan_out
            above = F.lit(0) if number == levels - 1 else F.floor(F.col("node") / width)
            parents = differing.select("file", F.col("node").alias("parent"))
            sides = [s.withColumn("parent", above).join(parents, ["file", "parent"], "left_semi").drop("parent") for s in sides]
        both = sides[0].join(sides[1], ["file", "node"], "full")
        differing = materialize(both.filter(~F.col("digest0").eqNullSafe(F.col("digest1"))))
    problem = F.when(F.col("digest1").isNull(), "missing").when(F.col("digest0").isNull(), "extra").otherwise("changed")
    return differing.select("file", F.col("node").alias("offset"), problem.alias("problem"))
