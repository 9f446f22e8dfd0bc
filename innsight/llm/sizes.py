"""Broadcast hints that depend on a measured size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELLS = 1 << 20


def broadcast_if_small(df: DataFrame, cells: Column, limit: int = CELLS) -> DataFrame:
    """Hint ``df`` for broadcasting if its rows hold at most ``limit`` values in
    all, ``cells`` each. A larger table is left to a shuffled join."""
    total = df.agg(F.sum(cells)).first()[0] or 0
    return F.broadcast(df) if total <= limit else df
