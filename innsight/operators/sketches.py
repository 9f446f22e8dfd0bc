"""Frequent items with a bounded error.

``frequent_items`` finds every value holding more than ``support`` of all rows and
estimates its count within ``error * N``, without a full group-by. Spark's
``approx_top_k`` keeps a sketch of bounded size per task and merges them; a sketch
that tracks ``m`` items is off by at most ``3.5 * N / m``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_items(df: DataFrame, column: str, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Values above ``support`` of the rows: ``(column, est_count, est_share)``.
    Nothing below ``support - 2 * error`` is listed. Nulls count as rows, not as a value."""
    total = df.count()
    # At most 1 / (support - 2 * error) values can hold that share of the rows.
    most = math.ceil(1 / (support - 2 * error))
    tracked = max(most, math.ceil(3.5 / error))
    top = df.filter(F.col(column).isNotNull()).agg(F.expr(f"approx_top_k(`{column}`, {most}, {tracked})").alias("_top"))
    found = top.select(F.explode("_top").alias("_t")).select(
        F.col("_t.item").alias(column), F.col("_t.count").cast("double").alias("est_count")
    )
    return found.filter(F.col("est_count") > F.lit((support - error) * total)).select(
        column, "est_count", (F.col("est_count") / F.lit(float(total or 1))).alias("est_share")
    )
