"""Resolving the rows of a large table against one that grows far more slowly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_SENT = 5_000_000
"""Most lookup rows that are broadcast. A row of three numbers takes about 60 bytes in memory."""


def sent_if_few(lookup: DataFrame, most: int = MOST_SENT) -> DataFrame:
    """``lookup`` for a join with far more rows: sent to them while it has at most ``most``
    rows, so that they stay where they are. Beyond, both sides are moved as Spark sees fit.
    Counts the rows, so give it a stored table or little more than that, and few columns."""
    return F.broadcast(lookup) if lookup.count() <= most else lookup
