"""Rerun and restart drills for the load and the warehouse build.

A data team runs these to prove the jobs are safe to retry: a rerun on the
same extracts adds nothing, and a run stopped part way (between tables or in
the middle of writing one) finishes on restart with exactly the tables an
uninterrupted run makes. The stop is real: a task of the chosen write raises,
Spark aborts the job, and the part folder is left without its commit marker.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.plans.operational import audit_operational, load_operational
from innsight.plans.warehouse import build_warehouse
from innsight.plans.workspace import Workspace
from innsight.sources.store import TableStore


def _stop_writing(table: str):
    def hook(name: str, df: DataFrame) -> DataFrame:
        if name != table:
            return df
        boom = F.raise_error(F.lit(f"drill: write of {table} stopped"))
        return df.filter(F.when(F.spark_partition_id() == 0, boom).otherwise(F.lit(True)))

    return hook


def rerun_load(spark: SparkSession, data_dir: str, ws: Workspace) -> DataFrame:
    """Load twice; per table the rows the second run wrote and the final count."""
    load_operational(spark, data_dir, ws.op, run_id="first")
    _, written = load_operational(spark, data_dir, ws.op, run_id="second")
    added = spark.createDataFrame(
        [(t, spark.read.parquet(p).count() if p else 0) for t, p in written.items()],
        "table_name string, rows_added long",
    )
    return audit_operational(ws.op).join(added, "table_name").select("table_name", "rows_added", "row_count")


def _interrupted(run, store: TableStore, stop_in: str) -> None:
    """Run ``run()`` with the write of ``stop_in`` failing part way; swallow only that
    failure. A run that completes was never stopped and proves nothing, so it fails."""
    store.before_write = _stop_writing(stop_in)
    try:
        run()
    except Exception as err:  # the injected task failure surfaces as a Spark error
        if "drill: write of" not in str(err):
            raise
    else:
        raise RuntimeError(f"the write of {stop_in} was never stopped")
    finally:
        store.before_write = None


def resume_load(
    spark: SparkSession, data_dir: str, ws: Workspace, stop_in: str = "bookings", run_id: str = "load-1"
) -> DataFrame:
    """Stop the load while it writes ``stop_in``, restart it, return the audit."""
    _interrupted(lambda: load_operational(spark, data_dir, ws.op, run_id), ws.op, stop_in)
    audit, _ = load_operational(spark, data_dir, ws.op, run_id)
    return audit


def resume_build(
    spark: SparkSession,
    data_dir: str,
    ws: Workspace,
    as_of: date,
    stop_in: str = "fact_bookings",
    run_id: str = "build-1",
) -> DataFrame:
    """Load, stop the build while it writes ``stop_in``, restart it, return the audit."""
    load_operational(spark, data_dir, ws.op, run_id="load-1")
    _interrupted(lambda: build_warehouse(ws.op, ws.wh, as_of, run_id=run_id), ws.wh, stop_in)
    return build_warehouse(ws.op, ws.wh, as_of, run_id=run_id)
