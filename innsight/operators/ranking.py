"""Global orderings without a single-partition window.

``rank_desc`` ranks rows by a value over the whole table the way SQL's
``rank()`` does. It first collapses rows to distinct values with counts
(partial aggregation, so a value shared by a third of all rows is one row per
task), range-partitions those values, and offsets each partition by the
total count of the partitions before it. Only one number per partition ever
reaches the driver.

``running_max_before`` gives each row the largest value among rows before it
in arrival order, as a two-level prefix scan over fixed-size blocks of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innsight.session import materialize
from innsight.sources.raw import ORDER

_POSITION_BITS = 33


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def rank_desc(df: DataFrame, value: str, name: str) -> DataFrame:
    """Add ``name`` = 1 + number of rows with a strictly greater non-NULL
    ``value``; rows with a NULL value rank after every non-NULL row."""
    spark = df.sparkSession
    counts = df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    ranged = materialize(counts.repartitionByRange(_partitions(df), F.desc(value)).withColumn("_pid", F.spark_partition_id()))
    totals = {r["_pid"]: r["_t"] for r in ranged.groupBy("_pid").agg(F.sum("_n").alias("_t")).collect()}
    offsets, running = [], 0
    for pid in sorted(totals):
        offsets.append((pid, running))
        running += totals[pid]
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _offset long")
    within = Window.partitionBy("_pid").orderBy(F.desc(value)).rowsBetween(Window.unboundedPreceding, -1)
    value_rank = ranged.join(F.broadcast(offset_df), "_pid").select(
        value, (F.lit(1) + F.col("_offset") + F.coalesce(F.sum("_n").over(within), F.lit(0))).alias(name)
    )
    ranked = df.join(value_rank, value, "left")
    return ranked.withColumn(name, F.coalesce(F.col(name), F.lit(running + 1)).cast("long"))


def running_max_before(
    df: DataFrame, value: str, name: str, order: str = ORDER, block_rows: int = 1 << 20
) -> DataFrame:
    """Add ``name``: the greatest ``value`` among rows earlier in ``order``
    (a ``(file_name, row_index)`` struct); NULL when there is none. NULL
    values never count."""
    rows = df.select(
        "*",
        F.col(f"{order}.file_name").alias("_file"),
        F.col(f"{order}.row_index").alias("_ri"),
        F.floor(F.col(f"{order}.row_index") / block_rows).alias("_blk"),
    )
    blocks = rows.groupBy("_file", "_blk").agg(F.max(value).alias("_bmax"))
    earlier_blocks = Window.orderBy("_file", "_blk").rowsBetween(Window.unboundedPreceding, -1)
    # One row per block of rows reaches this window.
    prefix = blocks.select("_file", "_blk", F.max("_bmax").over(earlier_blocks).alias("_before_block"))
    in_block = Window.partitionBy("_file", "_blk").orderBy("_ri").rowsBetween(Window.unboundedPreceding, -1)
    scanned = rows.withColumn("_before_row", F.max(value).over(in_block)).join(
        F.broadcast(prefix), ["_file", "_blk"]
    )
    return scanned.withColumn(name, F.greatest("_before_row", "_before_block")).drop(
        "_file", "_ri", "_blk", "_before_row", "_before_block"
    )
