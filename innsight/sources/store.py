"""Stored tables made of committed parts.

A stored table is a folder of *parts*. Every write goes to a fresh part folder
through Spark's Parquet writer, whose job commit leaves a ``_SUCCESS`` file
last; a part without it (a write that was stopped) is never read. A table's
current rows are its newest ``base`` part plus every later ``delta`` part.

* ``append`` adds a delta part: an insert that never rewrites stored rows.
* ``replace`` adds a base part: a new snapshot that readers switch to only
  once it is complete, so no reader sees a half-written table.
* ``settle`` replaces only the rows that may still change. Rows that never will
  again go to a ``settled`` part, which later calls leave alone. It counts once the
  ``open`` part written with it is complete, so no row is missing or there twice.
* ``merge`` puts one ``merged`` part in the place of many small ones. Its note names
  them, and they stop counting the moment it is complete. Appends may go on meanwhile.

A stopped load therefore leaves every table either as it was or with the new
part complete, and a rerun simply recomputes what is still missing. Paths go
through Hadoop's FileSystem API so the same code works on local disks, HDFS
and object stores.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

_PART = re.compile(r"^part-(\d{6,})-(base|delta|open|settled|merged)(?:-(.+))?$")


def _name(part: str) -> str:
    return part.rsplit("/", 1)[1]


class TableStore:
    """Tables under one root folder, each a sequence of committed parts."""

    def __init__(self, spark: SparkSession, root: str, file_sort: dict[str, tuple[str, ...]] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        # Optional hook applied to every DataFrame before it is written; recovery
        # drills use it to stop a write part way.
        self.before_write: Callable[[str, DataFrame], DataFrame] | None = None
        # Per table, columns to sort rows by inside each written file.
        self.file_sort = dict(file_sort or {})
        self._written: set[str] = set()  # parts written through this object

    # ------------------------------------------------------------ listing
    def table_path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _all_parts(self, table: str) -> list[tuple[int, str, str | None, str, bool]]:
        path = self._Path(self.table_path(table))
        if not self._fs.exists(path):
            return []
        found = []
        for status in self._fs.listStatus(path):
            name = status.getPath().getName()
            m = _PART.match(name)
            if not m or not status.isDirectory():
                continue
            full = f"{self.table_path(table)}/{name}"
            done = bool(self._fs.exists(self._Path(full + "/_SUCCESS")))
            found.append((int(m.group(1)), m.group(2), m.group(3), full, done))
        return sorted(found)

    def _merges(self, table: str) -> dict[str, dict]:
        """The note of every committed merged part."""
        merged = [p for p in self._all_parts(table) if p[1] == "merged" and p[4]]
        return {p[3]: json.loads(self.read_marker(f"{table}/_notes/{p[2]}")) for p in merged}

    def _counting(self, table: str) -> list[tuple[int, str, str | None, str]]:
        """Committed parts in order, merged ones in the place of those they replace."""
        merges = self._merges(table)
        replaced = {name for note in merges.values() for name in note["replaces"]}
        found = []
        for place, kind, tag, path, done in self._all_parts(table):
            if path in merges:
                place, kind = merges[path]["place"], merges[path]["kind"]
            if done and _name(path) not in replaced:
                found.append((place, kind, tag, path))
        return sorted(found, key=lambda p: (p[0], p[1], p[3]))

    def parts(self, table: str) -> list[str]:
        """Committed parts making up the table now, oldest first after settled ones."""
        committed = self._counting(table)
        start = max((i for i, p in enumerate(committed) if p[1] == "base"), default=0)
        settling = {p[2] for p in committed[start:] if p[1] == "open"}
        # A call that was stopped and repeated wrote its settled rows twice: the last part counts.
        settled = {p[2]: p[3] for p in committed[start:] if p[1] == "settled" and p[2] in settling}
        rest = [p for p in committed[start:] if p[1] != "settled"]
        newest = max((i for i, p in enumerate(rest) if p[1] == "open"), default=0)
        return [*settled.values(), *(p[3] for p in rest[newest:])]

    def open_parts(self, table: str) -> list[str]:
        """The parts whose rows may still change."""
        return [p for p in self.parts(table) if "-settled-" not in p.rsplit("/", 1)[1]]

    def exists(self, table: str) -> bool:
        return bool(self.parts(table))

    def has_tag(self, table: str, tag: str) -> bool:
        """Whether a part was committed under ``tag``, also if it has been merged since."""
        if any(p[2] == tag and p[4] and p[1] != "settled" for p in self._all_parts(table)):
            return True
        merged = (name for note in self._merges(table).values() for name in note["replaces"])
        return any(_PART.match(name).group(3) == tag for name in merged)

    def tagged(self, table: str, tag: str) -> str:
        """The part committed under ``tag``. It outlives a merge until ``drop_merged``."""
        for *_, found, path, done in self._all_parts(table):
            if found == tag and done:
                return path
        raise FileNotFoundError(f"the part {tag!r} of table {table!r} was merged and deleted, or never committed")

    def origins(self, table: str) -> dict[str, list[str]]:
        """Per part of the table, the names of the parts whose rows it holds: its own,
        or those that were merged into it."""
        merges = self._merges(table)
        return {p: merges[p]["holds"] if p in merges else [_name(p)] for p in self.parts(table)}

    def file_sizes(self, part: str) -> list[int]:
        """Bytes of each data file that a reader of ``part`` opens."""
        files = self._fs.listStatus(self._Path(part))
        return [f.getLen() for f in files if not f.getPath().getName().startswith(("_", "."))]

    # ------------------------------------------------------------ reading
    def read(self, table: str, schema: T.StructType | None = None, parts: list[str] | None = None) -> DataFrame:
        """The table's current rows, or those of the given ``parts`` of it."""
        paths = self.parts(table) if parts is None else parts
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"table {table!r} has no committed rows under {self.root}")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(*paths)

    # ------------------------------------------------------------ writing
    def _next_part(self, table: str, kind: str, tag: str | None) -> str:
        seq = max((p[0] for p in self._all_parts(table)), default=0) + 1
        suffix = f"-{tag}" if tag else ""
        return f"{self.table_path(table)}/part-{seq:06d}-{kind}{suffix}"

    def append(self, table: str, df: DataFrame, tag: str | None = None) -> str | None:
        """Commit ``df`` as new rows of ``table``. With a ``tag``, a part already
        committed under it makes this a no-op (exactly-once batch writes)."""
        if tag is not None and self.has_tag(table, tag):
            return None
        path = self._next_part(table, "delta", tag)
        self._write(table, df, path)
        return path

    def replace(self, table: str, df: DataFrame, tag: str | None = None) -> str | None:
        """Commit ``df`` as the whole new content of ``table``."""
        if tag is not None and self.has_tag(table, tag):
            return None
        path = self._next_part(table, "base", tag)
        self._write(table, df, path)
        return path

    def settle(self, table: str, rows: DataFrame, is_open: Column, tag: str) -> str | None:
        """Commit ``rows`` in place of the rows that were open so far: those for which
        ``is_open`` holds may change again, the others are settled for good."""
        if self.has_tag(table, tag):
            return None
        self._write(table, rows.filter(~is_open), self._next_part(table, "settled", tag))
        path = self._next_part(table, "open", tag)
        self._write(table, rows.filter(is_open), path)
        return path

    def merge(self, table: str, rows: DataFrame, parts: list[str]) -> str:
        """Commit ``rows``, the rows of ``parts`` and no others, in the place of these
        parts. Rows may be appended meanwhile, but the table must not be replaced."""
        counting = [p for p in self._counting(table) if p[3] in parts]
        if len(counting) < len(parts) or any(p[1] in ("open", "settled") for p in counting):
            raise ValueError(f"only appended and replaced parts of {table!r} that still count can be merged")
        merges, origins = self._merges(table), self.origins(table)
        bases = [p for p in counting if p[1] == "base"]
        place, kind = (bases or counting)[0][:2]
        tag = f"merge-{uuid.uuid4().hex[:12]}"
        note = {
            "place": place,
            "kind": kind,
            "holds": [name for p in counting for name in origins[p[3]]],
            "replaces": [n for p in counting for n in (_name(p[3]), *merges.get(p[3], {}).get("replaces", ()))],
            "note": self.note(table) if self.parts(table)[-1] in parts else None,
        }
        self.write_note(table, tag, note)
        path = self._next_part(table, "merged", tag)
        self._write(table, rows, path)
        return path

    def drop_merged(self, table: str) -> list[str]:
        """Delete the parts that a merge replaced, once nobody reads them any more. Only
        parts written through this object go; returns those that others wrote and left."""
        replaced = {name for note in self._merges(table).values() for name in note["replaces"]}
        left = []
        for *_, path, _done in self._all_parts(table):
            if _name(path) not in replaced:
                continue
            if path in self._written:
                self._fs.delete(self._Path(path), True)
            else:
                left.append(path)
        return left

    def _write(self, table: str, df: DataFrame, path: str) -> None:
        if self.before_write is not None:
            df = self.before_write(table, df)
        sort = self.file_sort.get(table)
        if sort:
            df = df.sortWithinPartitions(*sort)
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        self._written.add(path)

    # ------------------------------------------------------------ markers
    def write_marker(self, relative: str, text: str = "") -> str:
        """Create a small file (a publish marker or pointer) under the root."""
        full = f"{self.root}/{relative}"
        out = self._fs.create(self._Path(full), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        return full

    def read_marker(self, relative: str) -> str:
        stream = self._fs.open(self._Path(f"{self.root}/{relative}"))
        try:
            return self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_note(self, table: str, tag: str, note: dict) -> None:
        """Remember ``note`` with the part about to be written under ``tag``. It counts
        only once that part is committed, so both take effect together."""
        self.write_marker(f"{table}/_notes/{tag}", json.dumps(note))

    def note(self, table: str) -> dict | None:
        """The note of the newest part; None if it was written without one."""
        newest = _PART.match(_name(self.parts(table)[-1])) if self.exists(table) else None
        relative = f"{table}/_notes/{newest.group(3)}" if newest and newest.group(3) else None
        found = json.loads(self.read_marker(relative)) if relative and self.marker_exists(relative) else None
        return found["note"] if found and newest.group(2) == "merged" else found

    def marker_exists(self, relative: str) -> bool:
        return bool(self._fs.exists(self._Path(f"{self.root}/{relative}")))
