"""Distributed validation of raw rows against a :class:`~innsight.specs.TableSpec`.

Parquet tables accept anything, so the rules a database would enforce on
write are evaluated here as DataFrame jobs that return the rows breaking them.
Row rules (required columns, value checks, domains, lengths, times of day)
are plain column expressions evaluated in one pass with no shuffle. Key rules
(alternate keys, references) need one aggregation or join each.

A violation is reported as ``(table_name, rule, key)``: ``rule`` is
``kind:column`` and ``key`` is the row's primary key as a string.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from innsight.session import materialize
from innsight.sources.raw import ORDER
from innsight.specs import TIME_OF_DAY_PATTERN, Reference, TableSpec

ROW_KINDS = ("not_null", "check", "domain", "length", "type")
RULES = "_rules"
MOST_SENT = 1_000_000
"""Most unknown references that are broadcast; beyond, they are joined as Spark sees fit."""


def _rule(kind: str, column: str) -> Column:
    return F.lit(f"{kind}:{column}")


def row_rules(spec: TableSpec, kinds: Iterable[str] = ROW_KINDS) -> list[Column]:
    """One expression per row rule: the rule name when the row breaks it, else NULL.
    A rule whose inputs are NULL passes (only ``not_null`` looks at NULLs)."""
    kinds = set(kinds)
    out: list[Column] = []
    if "not_null" in kinds:
        out += [F.when(F.col(c).isNull(), _rule("not_null", c)) for c in spec.required]
    if "check" in kinds:
        out += [F.when(~chk.predicate(), _rule("check", chk.column)) for chk in spec.checks]
    if "domain" in kinds:
        out += [
            F.when(F.col(c).isNotNull() & ~F.col(c).isin(*values), _rule("domain", c))
            for c, values in spec.domains.items()
        ]
    if "length" in kinds:
        out += [F.when(F.length(c) > n, _rule("length", c)) for c, n in spec.lengths().items()]
    if "type" in kinds:
        out += [
            F.when(F.col(c).isNotNull() & ~F.col(c).rlike(TIME_OF_DAY_PATTERN), _rule("type", c))
            for c in spec.time_of_day
        ]
    return out


def rule_array(rules: list[Column]) -> Column:
    """Array of the rules a row breaks (empty when it breaks none)."""
    if not rules:
        return F.array().cast(T.ArrayType(T.StringType()))
    return F.filter(F.array(*rules), lambda r: r.isNotNull())


def with_row_rules(df: DataFrame, spec: TableSpec, kinds: Iterable[str] = ROW_KINDS) -> DataFrame:
    return df.withColumn(RULES, rule_array(row_rules(spec, kinds)))


def explode_rules(df: DataFrame, table: str, key: str, *extra: str) -> DataFrame:
    """One ``(table_name, rule, key)`` row per entry of the ``_rules`` array."""
    return df.select(
        F.lit(table).alias("table_name"),
        F.explode(RULES).alias("rule"),
        F.col(key).cast(T.StringType()).alias("key"),
        *extra,
    )


def row_violations(df: DataFrame, spec: TableSpec, kinds: Iterable[str] = ROW_KINDS) -> DataFrame:
    """Every (raw row, row rule) pair where the row breaks the rule; repeats kept."""
    return explode_rules(with_row_rules(df, spec, kinds), spec.name, spec.key)


def passes_row_rules(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows breaking no row rule."""
    rules = row_rules(spec)
    if not rules:
        return df
    return df.filter(F.coalesce(*rules).isNull())


def _ak_present(spec: TableSpec) -> Column:
    cond = F.lit(True)
    for c in spec.alternate_key:
        cond = cond & F.col(c).isNotNull()
    return cond


def alternate_key_sharing(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Alternate-key values held by rows with two or more distinct primary keys.
    Output: table_name, rule, value (parts joined by '|'), keys."""
    ak = list(spec.alternate_key)
    shared = (
        df.filter(_ak_present(spec))
        .groupBy(*ak)
        .agg(F.count_distinct(spec.key).alias("keys"))
        .filter(F.col("keys") >= 2)
    )
    return shared.select(
        F.lit(spec.name).alias("table_name"),
        _rule("unique", ak[0]).alias("rule"),
        F.concat_ws("|", *[F.col(c).cast(T.StringType()) for c in ak]).alias("value"),
        F.col("keys").cast(T.LongType()).alias("keys"),
    )


def missing_references(df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Child rows whose non-NULL reference names no row of the given parent tables."""
    out = None
    for ref in spec.references:
        parent_keys = parents[ref.parent].select(F.col(ref.parent_column).alias(ref.column))
        miss = df.filter(F.col(ref.column).isNotNull()).join(parent_keys, ref.column, "left_anti")
        part = miss.select(
            F.lit(spec.name).alias("table_name"),
            _rule("foreign_key", ref.column).alias("rule"),
            F.col(spec.key).cast(T.StringType()).alias("key"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def with_reference_rules(
    rows: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame], raw: DataFrame | None = None
) -> DataFrame:
    """Add ``_rules`` with the references of each row that name no row of ``parents``.

    Only the distinct values of a reference meet the parents' keys, and the few unknown
    ones are sent to the rows. The rows themselves are not moved, however many name one
    parent. ``raw`` may give rows that hold at least the same values and are cheaper to read."""
    if not spec.references:
        return rows.withColumn(RULES, rule_array([]))

    def value(ref: Reference, column: str) -> Column:
        return F.struct(F.lit(ref.column).alias("_column"), F.col(column).cast(T.StringType()).alias("_value"))

    named = (rows if raw is None else raw).select(F.inline(F.array(*[value(ref, ref.column) for ref in spec.references])))
    keys = None
    for ref in spec.references:
        part = parents[ref.parent].select(value(ref, ref.parent_column).alias("_key")).select("_key.*")
        keys = part if keys is None else keys.unionByName(part)
    unknown = materialize(named.dropna().distinct().join(keys, ["_column", "_value"], "left_anti"))
    few = unknown.count() <= MOST_SENT
    rules = []
    for i, ref in enumerate(spec.references):
        values = unknown.filter(F.col("_column") == ref.column).select(F.col("_value").alias(f"_unknown_{i}"))
        rows = rows.join(
            F.broadcast(values) if few else values, F.col(ref.column).cast(T.StringType()) == F.col(f"_unknown_{i}"), "left"
        )
        rules.append(F.when(F.col(f"_unknown_{i}").isNotNull(), _rule("foreign_key", ref.column)))
    return rows.withColumn(RULES, rule_array(rules)).drop(*[f"_unknown_{i}" for i in range(len(rules))])


def judge_candidates(
    candidates: DataFrame,
    spec: TableSpec,
    stored: DataFrame | None,
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Add ``_rules`` with the key rules a candidate row breaks.

    ``candidates`` are rows that passed the row rules, are first for their
    primary key in arrival order (``_order``) and are not stored yet.

    * ``unique:COL``: the alternate key equals a stored row's, or that of an
      earlier candidate.
    * ``foreign_key:COL``: a non-NULL reference names no row of ``parents``,
      which are stored tables: their keys are unique, so the join reads them as
      they are and Spark can split a parent that very many rows name.
    """
    rules: list[Column] = []
    judged = candidates
    if spec.alternate_key:
        ak = list(spec.alternate_key)
        present = _ak_present(spec)
        # Stored first, so that Spark can split a value that very many rows hold.
        first_holder = materialize(judged.filter(present).groupBy(*ak).agg(F.min(ORDER).alias("_ak_first")))
        judged = judged.join(first_holder, ak, "left")
        clash = F.col("_ak_first").isNotNull() & (F.col(ORDER) != F.col("_ak_first"))
        if stored is not None:
            stored_ak = stored.filter(present).select(*ak).distinct().withColumn("_ak_stored", F.lit(True))
            judged = judged.join(stored_ak, ak, "left")
            clash = clash | F.col("_ak_stored").isNotNull()
        rules.append(F.when(clash, _rule("unique", ak[0])))
    for i, ref in enumerate(spec.references):
        hit = f"_ref_hit_{i}"
        parent_keys = parents[ref.parent].select(F.col(ref.parent_column).alias(ref.column))
        judged = judged.join(parent_keys.withColumn(hit, F.lit(True)), ref.column, "left")
        rules.append(F.when(F.col(ref.column).isNotNull() & F.col(hit).isNull(), _rule("foreign_key", ref.column)))
    helper = [c for c in judged.columns if c.startswith("_ak_") or c.startswith("_ref_hit_")]
    return judged.withColumn(RULES, rule_array(rules)).drop(*helper)


def apply_defaults(df: DataFrame, spec: TableSpec, now: str | None = None) -> DataFrame:
    """Add every spec column the batch omits, filled with its declared default
    (NULL when it has none). Columns the batch carries pass through untouched,
    so a default never replaces an explicit NULL. ``now`` stands in for the
    current time where the default is the load time."""
    out = df
    for f in spec.schema.fields:
        if f.name in df.columns:
            continue
        default = spec.defaults.get(f.name)
        if default == "now":
            value = F.lit(now).cast(f.dataType) if now else F.localtimestamp().cast(f.dataType)
        else:
            value = F.lit(default).cast(f.dataType)
        out = out.withColumn(f.name, value)
    return out.select(*spec.columns, *[c for c in df.columns if c not in spec.columns])
