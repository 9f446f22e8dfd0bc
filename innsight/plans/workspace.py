"""Where jobs keep the tables they build, and the standard build sequences.

Jobs write into the folder the cluster names in ``spark.checkpoint.dir``: a
shared location every executor can reach. Each build sequence gets its own
fresh sub-folder, and within one Spark application a sequence already built
for the same extract folder is reused instead of rebuilt.

Sequences:

* ``loaded``     load_operational on the extracts;
* ``built``      loaded, then build_warehouse as of the first run date;
* ``refreshed``  built, then the guest upsert and a second build a month later.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import SparkSession

from innsight.session import checkpoint_root
from innsight.sources.store import TableStore
from innsight.specs import FILE_SORT

FIRST_RUN = date(2027, 1, 1)
SECOND_RUN = date(2027, 2, 1)


@dataclass
class Workspace:
    root: str
    op: TableStore
    wh: TableStore
    runs: dict[str, str] = field(default_factory=dict)


_BUILT: dict[tuple[str, str, str], Workspace] = {}


def shared_root(spark: SparkSession) -> str:
    return checkpoint_root(spark)


def new_workspace(spark: SparkSession, label: str) -> Workspace:
    root = f"{shared_root(spark)}/innsight/{label}-{uuid.uuid4().hex[:10]}"
    return Workspace(
        root,
        TableStore(spark, f"{root}/operational", FILE_SORT),
        TableStore(spark, f"{root}/warehouse", FILE_SORT),
    )


def extracts_version(spark: SparkSession, data_dir: str) -> str:
    """The extract folder with a digest of its files' names, sizes and times, so
    that a build is reused only for the files it was made from."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(data_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for entry in fs.listStatus(path):
        for file in fs.listStatus(entry.getPath()) if entry.isDirectory() else [entry]:
            found.append(f"{entry.getPath().getName()}/{file.getPath().getName()} {file.getLen()} {file.getModificationTime()}")
    return f"{data_dir}#{hashlib.sha256(chr(10).join(sorted(found)).encode()).hexdigest()}"


def cached(spark: SparkSession, data_dir: str, sequence: str) -> Workspace | None:
    return _BUILT.get((shared_root(spark), extracts_version(spark, data_dir), sequence))


def remember(spark: SparkSession, data_dir: str, sequence: str, ws: Workspace) -> Workspace:
    _BUILT[(shared_root(spark), extracts_version(spark, data_dir), sequence)] = ws
    return ws


def loaded(spark: SparkSession, data_dir: str) -> Workspace:
    """Operational tables loaded from ``data_dir``."""
    from innsight.plans.operational import load_operational

    ws = cached(spark, data_dir, "loaded")
    if ws is None:
        ws = new_workspace(spark, "loaded")
        ws.runs["load"] = "load-1"
        load_operational(spark, data_dir, ws.op, run_id=ws.runs["load"])
        remember(spark, data_dir, "loaded", ws)
    return ws


def built(spark: SparkSession, data_dir: str) -> Workspace:
    """Operational tables plus the warehouse built as of the first run date."""
    from innsight.plans.warehouse import build_warehouse

    ws = cached(spark, data_dir, "built")
    if ws is None:
        ws = loaded(spark, data_dir)
        if "build" not in ws.runs:
            ws.runs["build"] = "build-1"
            build_warehouse(ws.op, ws.wh, FIRST_RUN, run_id=ws.runs["build"])
        remember(spark, data_dir, "built", ws)
    return ws


def refreshed(spark: SparkSession, data_dir: str) -> Workspace:
    """A separate workspace: load, build as of the first run date, merge the
    later guest extract, then build again as of the second run date."""
    from innsight.plans.guests import upsert_guest_updates
    from innsight.plans.operational import load_operational
    from innsight.plans.warehouse import build_warehouse

    ws = cached(spark, data_dir, "refreshed")
    if ws is None:
        ws = new_workspace(spark, "refreshed")
        load_operational(spark, data_dir, ws.op, run_id="load-1")
        build_warehouse(ws.op, ws.wh, FIRST_RUN, run_id="build-1")
        upsert_guest_updates(spark, data_dir, ws.op, run_id="upsert-1")
        build_warehouse(ws.op, ws.wh, SECOND_RUN, run_id="build-2")
        ws.runs.update(load="load-1", build="build-1", upsert="upsert-1", refresh="build-2")
        remember(spark, data_dir, "refreshed", ws)
    return ws
