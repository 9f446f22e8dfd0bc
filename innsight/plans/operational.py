"""The operational layer: validated, de-duplicated copies of the raw extracts.

``load_operational`` loads the ten extracts parents first. For each table:

1. every raw row is judged by the row rules; rows breaking one are quarantined;
2. of the rest, the first row per primary key in arrival order is the
   candidate; later rows with that key are skipped silently, and a key that is
   already stored is skipped too (stored rows are never updated);
3. a candidate is quarantined when its alternate key equals a stored row's or
   an earlier candidate's, or when a non-NULL reference names no stored parent;
4. the survivors are committed as a new part of the stored table.

Rerunning on the same extracts therefore adds nothing and quarantines the same
rows, and restarting a stopped load finishes exactly the missing work.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.storagelevel import StorageLevel

from innsight.operators.dedupe import absent_from, first_per_key
from innsight.operators.positions import at_places
from innsight.operators.validation import (
    RULES,
    alternate_key_sharing,
    apply_defaults,
    explode_rules,
    judge_candidates,
    missing_references,
    passes_row_rules,
    row_violations,
    with_reference_rules,
    with_row_rules,
)
from innsight.sources.csv import stage_extract
from innsight.sources.raw import ORDER, read_raw
from innsight.sources.store import TableStore
from innsight.plans.levels import run_levels
from innsight.specs import DATE_RANGES, LOAD_LEVELS, LOAD_ORDER, OPERATIONAL, RAW_TABLES, TableSpec

QUARANTINE = "quarantine"
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("key", T.StringType()),
    ]
)


def read_extract(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    """A raw extract typed by its spec, with omitted columns defaulted and ``_order``."""
    return apply_defaults(read_raw(spark, data_dir, spec), spec)


def normalise_times(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Store times of day as HH:mm:ss, the way a TIME column holds them."""
    for c in spec.time_of_day:
        parts = F.split(F.col(c), ":")
        df = df.withColumn(
            c,
            F.when(
                F.col(c).isNotNull(),
                F.concat_ws(":", F.lpad(F.get(parts, 0), 2, "0"), F.get(parts, 1), F.coalesce(F.get(parts, 2), F.lit("00"))),
            ),
        )
    return df


def read_operational(store: TableStore, table: str) -> DataFrame:
    return store.read(table, OPERATIONAL[table].schema)


def load_table(
    store: TableStore,
    data_dir: str,
    table: str,
    run_id: str,
) -> str | None:
    """Load one extract into ``store``; returns the committed part (None when
    the table was already complete for this run)."""
    tag = f"run-{run_id}"
    if store.has_tag(table, tag):
        return None
    raw = read_extract(store.spark, data_dir, OPERATIONAL[table])
    return commit_batch(store, table, raw, run_id, tag)


def commit_batch(
    store: TableStore,
    table: str,
    raw: DataFrame,
    run_id: str,
    tag: str,
    parents_store: TableStore | None = None,
    memory: str | None = None,
) -> str | None:
    """Judge a batch of raw rows (with ``_order``) against what ``store``
    holds, quarantine the rejected rows and append the accepted ones, both
    under ``tag`` so a replayed batch commits nothing twice. Parents are read
    from ``parents_store`` (default: ``store``). Returns the committed part.

    A code's first valid row decides, also if it is rejected. Within a batch that
    holds by itself; ``memory`` names a table of ``store`` that carries rejected
    codes over to later batches of the same stream."""
    spec = OPERATIONAL[table]
    parents_store = parents_store or store
    stored = read_operational(store, table) if store.exists(table) else None
    parents = {ref.parent: read_operational(parents_store, ref.parent) for ref in spec.references}

    # Only keys and references are judged. The accepted rows of growing tables are then
    # picked by their places as the batch is read again, so free text crosses one
    # shuffle at most: the one that sorts it into date ranges.
    valid = passes_row_rules(raw, spec)
    judged_columns = dict.fromkeys([spec.key, *spec.alternate_key, *(ref.column for ref in spec.references), ORDER])
    keys = valid.select(*judged_columns)
    if not spec.alternate_key:  # references are judged where the rows are read, and stay behind
        keys = with_reference_rules(keys, spec, parents, raw).select(spec.key, ORDER, RULES)
    candidates = absent_from(first_per_key(keys, [spec.key]), stored, [spec.key])
    if memory and store.exists(memory):
        candidates = absent_from(candidates, store.read(memory), [spec.key])
    # The writes below all read the judged keys; keep them cached in between
    # (a lost cached block is recomputed from the deterministic plan).
    judged = judge_candidates(candidates, spec, stored, parents) if spec.alternate_key else candidates
    judged = judged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # The quarantine goes first: if the load stops between the two writes,
        # the table is not committed and a restart redoes both.
        rejected = explode_rules(judged.filter(F.size(RULES) > 0), table, spec.key)
        quarantine = row_violations(raw, spec).unionByName(rejected).select(F.lit(run_id).alias("run_id"), "*")
        store.append(f"{QUARANTINE}/{table}", quarantine, tag=tag)
        if memory:
            store.append(memory, judged.filter(F.size(RULES) > 0).select(spec.key), tag=tag)
        places = judged.filter(F.size(RULES) == 0).select(ORDER)
        accepted = at_places(valid, places) if table in DATE_RANGES else valid.join(places, ORDER, "left_semi")
        accepted = normalise_times(accepted.select(*spec.columns), spec)
        if table in DATE_RANGES:
            accepted = accepted.repartitionByRange(*DATE_RANGES[table])
        return store.append(table, accepted, tag=tag)
    finally:
        judged.unpersist()


def load_operational(
    spark: SparkSession,
    data_dir: str,
    store: TableStore,
    run_id: str | None = None,
    after_table: Callable[[str], None] | None = None,
    tables: Collection[str] | None = None,
) -> tuple[DataFrame, dict[str, str | None]]:
    """Load the ten extracts of ``data_dir`` into ``store``, parents first.

    ``run_id`` names the run; restarting a stopped run with the same id skips
    tables it already committed and redoes only what is missing. A different
    id reruns the load against the stored tables (which then adds nothing).
    Independent tables load together; a table starts only once its parents
    committed. ``after_table`` is called after each table commits.

    ``tables`` restricts the load to some tables (their parents must be loaded).

    Returns the audit (``table_name``, ``row_count``) and the part written per table.
    """
    run_id = run_id or uuid.uuid4().hex[:12]
    wanted = set(tables or LOAD_ORDER)
    levels = [tuple(t for t in level if t in wanted) for level in LOAD_LEVELS]
    written = run_levels([lv for lv in levels if lv], lambda t: load_table(store, data_dir, t, run_id), after_table)
    return audit_operational(store), {t: written[t] for t in LOAD_ORDER if t in written}


def load_operational_from_csv(
    spark: SparkSession, csv_dir: str, store: TableStore, run_id: str | None = None
) -> tuple[DataFrame, dict[str, str | None]]:
    """Load ten headed CSV extracts (``<table>.csv``) as ``load_operational`` loads
    the same rows. All ten are parsed before any table changes, so one malformed
    field fails the load and leaves every table as it was."""
    staged = f"{store.root}/_staging/csv-{uuid.uuid4().hex[:12]}"
    run_levels([LOAD_ORDER], lambda t: stage_extract(spark, csv_dir, staged, OPERATIONAL[t]))
    return load_operational(spark, staged, store, run_id)


def audit_operational(store: TableStore) -> DataFrame:
    """Row count of each operational table (0 for a table with no rows)."""
    counts = [
        read_operational(store, t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in LOAD_ORDER
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def quarantined(store: TableStore, run_id: str | None = None) -> DataFrame:
    """Rejected rows of the load (of one run, when ``run_id`` is given)."""
    parts = [store.read(f"{QUARANTINE}/{t}", QUARANTINE_SCHEMA) for t in LOAD_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if run_id is not None:
        out = out.filter(F.col("run_id") == run_id)
    return out.select("table_name", "rule", "key")


# --------------------------------------------------------------- raw checks
def raw_tables(spark: SparkSession, data_dir: str, names=LOAD_ORDER) -> dict[str, DataFrame]:
    return {t: read_extract(spark, data_dir, RAW_TABLES[t]) for t in names}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_rows(spark: SparkSession, data_dir: str, kinds: tuple[str, ...]) -> DataFrame:
    """Raw rows breaking row rules of the given kinds, one row per (row, rule)."""
    raws = raw_tables(spark, data_dir)
    return _union([row_violations(raws[t], OPERATIONAL[t], kinds) for t in LOAD_ORDER])


def check_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw payments whose method is not one of the allowed codes, with the value."""
    spec = OPERATIONAL["payments"]
    raw = read_extract(spark, data_dir, spec)
    checked = with_row_rules(raw, spec, ("domain",))
    return checked.select(
        F.lit("payments").alias("table_name"),
        F.explode(RULES).alias("rule"),
        F.col("payment_code").alias("key"),
        F.col("payment_method").alias("value"),
    )


def check_alternate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    raws = raw_tables(spark, data_dir)
    return _union(
        [alternate_key_sharing(raws[t], OPERATIONAL[t]) for t in LOAD_ORDER if OPERATIONAL[t].alternate_key]
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw child rows whose reference names no raw parent row, valid or not."""
    raws = raw_tables(spark, data_dir)
    return _union(
        [missing_references(raws[t], OPERATIONAL[t], raws) for t in LOAD_ORDER if OPERATIONAL[t].references]
    )


def _full_row(df: DataFrame, spec: TableSpec):
    return F.struct(*[F.col(c) for c in spec.columns])


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Primary keys found on two or more raw rows, and how many distinct rows
    they cover (NULLs compare equal)."""
    frames = []
    for t in (*LOAD_ORDER[:7], "guest_updates", *LOAD_ORDER[7:]):
        spec = RAW_TABLES[t]
        raw = read_extract(spark, data_dir, spec)
        frames.append(
            raw.groupBy(spec.key)
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(_full_row(raw, spec)).alias("distinct_rows"))
            .filter(F.col("rows") >= 2)
            .select(
                F.lit(t).alias("table_name"),
                F.col(spec.key).cast(T.StringType()).alias("key"),
                "rows",
                "distinct_rows",
            )
        )
    return _union(frames)


def duplicate_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct full rows and distinct keys of each raw table."""
    frames = []
    for t in (*LOAD_ORDER[:7], "guest_updates", *LOAD_ORDER[7:]):
        spec = RAW_TABLES[t]
        raw = read_extract(spark, data_dir, spec)
        per_row = raw.groupBy(*spec.columns).agg(F.count(F.lit(1)).alias("_n"))
        frames.append(
            per_row.agg(
                F.sum("_n").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.count_distinct(spec.key).alias("distinct_keys"),
            ).select(F.lit(t).alias("table_name"), "rows", "distinct_rows", "distinct_keys")
        )
    return _union(frames)


def rejection_summary(violations: DataFrame) -> DataFrame:
    """Violations and distinct keys per table and rule."""
    return violations.groupBy("table_name", "rule").agg(
        F.count(F.lit(1)).alias("violations"), F.count_distinct("key").alias("distinct_keys")
    )


def defaults_for_batch(batch: DataFrame, spec: TableSpec, now: str | None = None) -> DataFrame:
    """``batch`` with every omitted spec column filled from its default."""
    return apply_defaults(batch, spec, now)
