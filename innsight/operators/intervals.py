"""Date-interval operators for stays ``[check_in, check_out)``.

Spark has no interval join. Two patterns keep the work proportional to the
answer rather than to all pairs or all nights:

* ``overlapping_pairs`` buckets each interval into the fixed-width date
  buckets it touches and equi-joins on (group, bucket); a pair is emitted
  only in the bucket holding the start of its overlap, so exactly once. A
  group's rows meet only rows of the same bucket, never the whole group.
* ``coverage_by_night`` turns stays into +1/-1 events, sums them per
  (group, day) first (so a hot hotel is one row per day), takes running sums
  over those days, and expands only the spans where coverage is positive.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_EPOCH = date(1970, 1, 1)


def _bucket(d: Column, days: int) -> Column:
    return F.floor(F.datediff(d, F.lit(_EPOCH)) / days).cast("long")


def overlapping_pairs(
    stays: DataFrame,
    group: str,
    ident: str,
    start: str = "check_in_date",
    end: str = "check_out_date",
    bucket_days: int = 31,
) -> DataFrame:
    """Unordered pairs of rows of one ``group`` whose intervals share a night.

    Output: group, ``{ident}_a`` (the smaller id by bytes), ``{ident}_b`` and
    ``overlap_nights`` (earlier end minus later start, at least 1).
    Intervals with ``end <= start`` cover no night and never pair.
    """
    base = stays.select(group, ident, start, end).filter(F.col(end) > F.col(start))
    spread = base.select(
        "*",
        F.explode(F.sequence(_bucket(F.col(start), bucket_days), _bucket(F.date_sub(F.col(end), 1), bucket_days))).alias(
            "_bucket"
        ),
    )
    a = spread.select(*[F.col(c).alias(f"{c}_a") for c in (group, ident, start, end, "_bucket")])
    b = spread.select(*[F.col(c).alias(f"{c}_b") for c in (group, ident, start, end, "_bucket")])
    overlap_start = F.greatest(F.col(f"{start}_a"), F.col(f"{start}_b"))
    overlap_end = F.least(F.col(f"{end}_a"), F.col(f"{end}_b"))
    joined = a.join(
        b,
        (F.col(f"{group}_a") == F.col(f"{group}_b"))
        & (F.col("_bucket_a") == F.col("_bucket_b"))
        & (F.col(f"{ident}_a") < F.col(f"{ident}_b"))
        & (F.col(f"{start}_a") < F.col(f"{end}_b"))
        & (F.col(f"{start}_b") < F.col(f"{end}_a")),
    )
    return joined.filter(_bucket(overlap_start, bucket_days) == F.col("_bucket_a")).select(
        F.col(f"{group}_a").alias(group),
        F.col(f"{ident}_a"),
        F.col(f"{ident}_b"),
        F.datediff(overlap_end, overlap_start).cast("int").alias("overlap_nights"),
    )


def _events(stays: DataFrame, keys: list[str], start: str, end: str, name: str) -> DataFrame:
    opens = stays.select(*keys, F.col(start).alias("day"), F.lit(1).alias(name))
    closes = stays.select(*keys, F.col(end).alias("day"), F.lit(-1).alias(name))
    return opens.unionByName(closes).groupBy(*keys, "day").agg(F.sum(name).alias(name))


def coverage_by_night(
    stays: DataFrame,
    group: str,
    unit: str,
    start: str = "check_in_date",
    end: str = "check_out_date",
    night: str = "night",
) -> DataFrame:
    """Per ``group`` and night covered by at least one stay: ``units_covered``
    (distinct ``unit`` values covering it) and ``stays`` (stays covering it)."""
    stays = stays.filter(F.col(end) > F.col(start)).select(group, unit, start, end)
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    # Per unit: coverage count after each event day, and whether it switched on or off.
    per_unit = _events(stays, [group, unit], start, end, "d_stays")
    unit_w = running.partitionBy(unit)
    per_unit = per_unit.withColumn("_cnt", F.sum("d_stays").over(unit_w))
    per_unit = per_unit.withColumn("_prev", F.lag("_cnt", 1, 0).over(Window.partitionBy(unit).orderBy("day")))
    switches = per_unit.select(
        group,
        "day",
        ((F.col("_cnt") > 0).cast("int") - (F.col("_prev") > 0).cast("int")).alias("d_units"),
        F.col("d_stays"),
    )
    per_group = switches.groupBy(group, "day").agg(F.sum("d_units").alias("d_units"), F.sum("d_stays").alias("d_stays"))

    group_w = running.partitionBy(group)
    spans = per_group.select(
        group,
        "day",
        F.sum("d_units").over(group_w).alias("units_covered"),
        F.sum("d_stays").over(group_w).alias("stays"),
        F.lead("day").over(Window.partitionBy(group).orderBy("day")).alias("_next"),
    ).filter(F.col("stays") > 0)
    return spans.select(
        group,
        F.explode(F.sequence(F.col("day"), F.date_sub(F.col("_next"), 1))).alias(night),
        F.col("units_covered").cast("long").alias("units_covered"),
        F.col("stays").cast("long").alias("stays"),
    )


def date_spine(spark, start: date, end: date, name: str = "d") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, generated on
    the executors by ``spark.range`` rather than listed on the driver."""
    n_days = (end - start).days + 1
    return spark.range(n_days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))
