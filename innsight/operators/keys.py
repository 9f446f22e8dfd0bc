"""Surrogate keys: consecutive 64-bit integers in natural-key order, computed
without funnelling rows through one partition.

``row_number()`` over an unpartitioned window would move every row to a single
task. Instead rows are range-partitioned and sorted by the natural key, each
partition counts its rows, and a running total of those counts (one row per
partition, a bounded broadcast) offsets the position of each row inside its
partition. Because the natural key orders rows totally, the result depends
only on the data, not on how it was split: rerunning gives the same keys.

Range bounds are sampled, and a recomputed sample may split rows
differently, so the tagged rows are checkpointed (written to the shared
checkpoint folder) and both the counts and the positions read that one copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innsight.session import materialize

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def _partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def with_row_index(df: DataFrame, order: Sequence[str | Column], name: str, start: int | Column = 1) -> DataFrame:
    """Add ``name``: ``start``, ``start + 1``, ... following ``order``, which must
    be unique per row."""
    ranged = df.repartitionByRange(_partitions(df), *order).sortWithinPartitions(*order)
    tagged = materialize(
        ranged.withColumn("_mid", F.monotonically_increasing_id()).select(
            "*",
            F.shiftright("_mid", _POSITION_BITS).alias("_pid"),
            F.col("_mid").bitwiseAND((1 << _POSITION_BITS) - 1).alias("_pos"),
        )
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (start_col + F.col("_offset") + F.col("_pos")).cast("bigint"))
        .drop("_mid", "_pid", "_pos", "_offset")
    )


def max_key(existing: DataFrame | None, key: str) -> int:
    """Largest issued key (0 when none); a single scalar aggregate."""
    if existing is None:
        return 0
    value = existing.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def assign_surrogate_keys(
    new_rows: DataFrame, natural: Sequence[str], key: str, existing: DataFrame | None = None
) -> DataFrame:
    """Give ``new_rows`` keys above every key in ``existing``, in natural-key
    order. Issued keys are never touched; pair this with a write so keys are
    fixed before any fact refers to them."""
    start = max_key(existing, key) + 1
    keyed = with_row_index(new_rows, list(natural), key, start)
    return keyed.select(key, *[c for c in new_rows.columns if c != key])


def assign_unique_keys(
    new_rows: DataFrame, key: str, existing: DataFrame | None = None, above: int | None = None
) -> DataFrame:
    """Give ``new_rows`` unique keys above every key in ``existing`` (or above a
    largest key that is known already) without ordering them: ``monotonically_increasing_id`` packs the task index into
    the high bits, so keys stay unique even when a task is retried, and no
    shuffle or sort is needed. For large fact tables written once."""
    start = (max_key(existing, key) if above is None else above) + 1
    keyed = new_rows.withColumn(key, (F.lit(start) + F.monotonically_increasing_id()).cast("bigint"))
    return keyed.select(key, *[c for c in new_rows.columns if c != key])
