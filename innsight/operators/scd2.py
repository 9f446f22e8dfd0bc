"""Type-2 slowly changing dimension merge.

Versions are dated by the run, not by the change: a version opened by a run
on ``as_of`` starts that day; one closed by it ends the day before. Only a
change in a *tracked* column opens a version; other attributes are refreshed
only when that happens. A member missing from the source keeps its current
version.

The merge is three joins on the natural key and produces the complete next
snapshot, which the caller writes as a new table version, so no reader ever
sees a member without a current version.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innsight.operators.keys import assign_surrogate_keys


def scd2_merge(
    dim: DataFrame | None,
    source: DataFrame,
    natural_key: str,
    surrogate_key: str,
    tracked: Sequence[str],
    as_of: date | str,
    columns: Sequence[str],
) -> DataFrame:
    """Next snapshot of ``dim`` given the latest ``source`` rows.

    ``source`` holds one row per natural key with every attribute in
    ``columns`` (the dimension's columns between the surrogate key and the
    validity columns). The snapshot keeps every stored version; it closes the
    current version of members whose tracked values changed and opens a new
    version, with a new surrogate key, for them and for new members.
    """
    as_of_col = F.to_date(F.lit(str(as_of)))
    attrs = [c for c in columns if c != natural_key]
    source = source.select(natural_key, *attrs)
    out_cols = [surrogate_key, natural_key, *attrs, "eff_start_date", "eff_end_date", "is_current"]

    if dim is None:
        changed = source.limit(0).select(natural_key)
        kept = None
    else:
        current = dim.filter(F.col("is_current")).select(
            natural_key, *[F.col(c).alias(f"_cur_{c}") for c in tracked]
        )
        differs = None
        for c in tracked:
            d = ~F.col(c).eqNullSafe(F.col(f"_cur_{c}"))
            differs = d if differs is None else differs | d
        changed = source.join(current, natural_key).filter(differs).select(natural_key)
        flagged = dim.join(changed.withColumn("_changed", F.lit(True)), natural_key, "left")
        closing = F.col("_changed").isNotNull() & F.col("is_current")
        kept = flagged.select(
            *[F.col(c) for c in out_cols if c not in ("eff_end_date", "is_current")],
            F.when(closing, F.date_sub(as_of_col, 1)).otherwise(F.col("eff_end_date")).alias("eff_end_date"),
            F.when(closing, F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
        ).select(*out_cols)

    # Members with no current version once changed ones are closed.
    if dim is None:
        opening = source
    else:
        still_current = dim.filter(F.col("is_current")).select(natural_key).join(changed, natural_key, "left_anti")
        opening = source.join(still_current, natural_key, "left_anti")
    opened = opening.select(
        natural_key,
        *attrs,
        as_of_col.alias("eff_start_date"),
        F.lit(None).cast("date").alias("eff_end_date"),
        F.lit(True).alias("is_current"),
    )
    keyed = assign_surrogate_keys(opened, [natural_key], surrogate_key, dim)
    keyed = keyed.select(*out_cols)
    return keyed if kept is None else kept.unionByName(keyed)

