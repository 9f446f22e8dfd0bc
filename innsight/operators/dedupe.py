"""Keeping one row per key by arrival order, and key-guarded inserts.

All of these are aggregations or anti joins, never a window over a key: a
grouped ``min``/``max`` of the row combines partially on the map side, so a key
that repeats on a third of all rows still reaches the shuffle as one row per
input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.sources.raw import ORDER


def _pick(df: DataFrame, keys: Sequence[str], order: str, first: bool) -> DataFrame:
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    # ``order`` leads the compared row, so that it crosses the shuffle only once.
    row = F.struct(order, *[c for c in rest if c != order])
    picked = df.groupBy(*keys).agg((F.min if first else F.max)(row).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in rest])


def first_per_key(df: DataFrame, keys: Sequence[str], order: str = ORDER) -> DataFrame:
    """The earliest row per key by ``order`` (ties impossible when ``order`` is unique)."""
    return _pick(df, keys, order, first=True)


def last_per_key(df: DataFrame, keys: Sequence[str], order: str = ORDER) -> DataFrame:
    """The latest row per key by ``order``."""
    return _pick(df, keys, order, first=False)


def absent_from(batch: DataFrame, stored: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key is not stored yet (``INSERT ... WHERE NOT EXISTS``)."""
    if stored is None:
        return batch
    return batch.join(stored.select(*keys), list(keys), "left_anti")


def insert_if_absent(batch: DataFrame, stored: DataFrame | None, keys: Sequence[str], order: str = ORDER) -> DataFrame:
    """New rows for an insert that keeps stored rows: the first batch row per
    key, minus keys already stored (``ON CONFLICT (key) DO NOTHING``)."""
    return absent_from(first_per_key(batch, keys, order), stored, keys)
