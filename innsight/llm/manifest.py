"""A Merkle manifest of a table, and proofs that rows received later belong to it.

Every row is a leaf. Rows are split into trees by a column and ordered by their
id; runs of ``FANOUT`` nodes are hashed into a parent until one node per tree is
left, and the trees' tops are hashed the same way into one root. Who knows the
root can check any row by the hashes beside its path to the top.

The levels are stored as node rows, each with a link to its parent. A recursive
query then climbs from the leaves: each step joins the parents, appends the
siblings found there to the proof and folds the received row's hash with them.
Leaves of one parent climb in one row, since all that lies above is the same for
them. So a step moves one hash for each leaf, however long the proofs grow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innsight.llm.sizes import broadcast_if_small
from innsight.operators.keys import with_row_index
from innsight.session import materialize

FANOUT = 8
_TOP = 64  # levels from here on join the trees
_LEVEL_BITS = 48


def row_hash(fields: list[Column]) -> Column:
    """SHA-256 of a row: each value as its length in UTF-8 bytes, ``:`` and its text;
    ``-`` for null. So no two different rows read the same."""
    texts = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _parent_hash(children: Column) -> Column:
    """Hash of a node from its children's hashes, which count as hexadecimal text."""
    return F.unhex(F.sha2(F.lower(F.hex(children)), 256))


def _node(level: Column | int, first: Column) -> Column:
    level = level if isinstance(level, Column) else F.lit(level)
    return F.shiftleft(level.cast("bigint"), _LEVEL_BITS) + first


def _joined(items: Column) -> Column:
    """Concatenation of an array of binary values."""
    return F.unhex(F.array_join(F.transform(items, F.hex), ""))


def _swapped(children: Column, place: Column, value: Column) -> Column:
    """The hashes ``children`` with that at ``place`` replaced by ``value``."""
    return F.concat(F.substring(children, F.lit(1), 32 * place), value, F.substring(children, 32 * place + 33, F.octet_length(children)))


def _grown(level: DataFrame, number: int) -> DataFrame:
    """The next level above ``level``, which has ``start`` and ``width`` (nodes) of
    each tree, ``at`` (place in its level) and ``hash``."""
    run = F.array_sort(F.collect_list(F.struct("at", "hash")))
    groups = level.filter("width > 1").groupBy("start", "width", "ordinal", F.floor(F.col("at") / FANOUT).alias("up")).agg(run.alias("run"))
    children = _joined(F.col("run.hash"))
    rows = groups.select("start", "ordinal", F.ceil(F.col("width") / FANOUT).alias("width"), F.col("up").alias("at"), children.alias("children"))
    return materialize(rows.withColumn("hash", _parent_hash(F.col("children"))).withColumn("level", F.lit(number)))


def _linked(level: DataFrame, trees: int) -> DataFrame:
    """Add ``node``, ``parent`` and ``place`` (among the parent's children). A tree's
    top has its parent among the levels that join the trees."""
    reach = F.pow(F.lit(FANOUT), F.col("level") % _TOP).cast("bigint")
    up = F.col("start") + F.floor(F.col("at") / FANOUT) * reach * FANOUT
    over = _node(_TOP + 1, F.floor(F.col("ordinal") / FANOUT) * FANOUT)
    apex = (F.col("level") < _TOP) & F.lit(trees > 1)
    return level.select(
        "*",
        _node(F.col("level"), F.col("start") + F.col("at") * reach).alias("node"),
        F.when(F.col("width") > 1, _node(F.col("level") + 1, up)).when(apex, over).alias("parent"),
        (F.when(F.col("width") > 1, F.col("at")).otherwise(F.col("ordinal")) % FANOUT).alias("place"),
    )


_CLIMB = """
WITH RECURSIVE climb (bundle, parent, place, folded, above) AS (
  SELECT node, parent, place, folded, CAST('' AS BINARY) FROM {starts}
  UNION ALL
  SELECT bundle, n.parent, n.place,
    transform(folded, f -> unhex(sha2(lower(hex(concat(
      substring(children, 1, 32 * c.place), f, substring(children, 32 * c.place + 33)))), 256))),
    concat(above, substring(children, 1, 32 * c.place), substring(children, 32 * c.place + 33))
  FROM climb c JOIN {nodes} n ON n.node = c.parent
)
SELECT bundle, folded, above FROM climb WHERE parent IS NULL LIMIT ALL
"""


def audit_rows(rows: DataFrame, id_col: str, tree_col: str, stored: list[Column], received: list[Column]) -> DataFrame:
    """Build the manifest over the ``stored`` values of all rows and check the
    ``received`` ones against it: ``(id_col, tree_col, leaf, subroot, root, proof,
    folded_root, verified)``, hashes as lower-case hexadecimal text.

    ``proof`` holds the siblings on the way from the row to the root, end to end;
    ``folded_root`` is the root that they give with the received row. A null tree is
    a tree of its own, before all others. Rows without an id come first in their
    tree; rows that share an id stand in the order of their hashes, and equal rows
    are separate leaves. No rows in, no rows out."""
    hashed = rows.select(F.col(id_col).alias("id"), F.col(tree_col).alias("tree"), row_hash(stored).alias("leaf"), row_hash(received).alias("received"))
    indexed = with_row_index(hashed, ["tree", "id", "leaf"], "row", 0)
    spans = indexed.groupBy("tree").agg(F.min("row").alias("start"), F.count("*").alias("size"))
    trees = materialize(with_row_index(spans, ["tree"], "ordinal", 0))
    count, largest = trees.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()

    same_tree = F.col("leaves.tree").eqNullSafe(F.col("trees.tree"))
    placed = indexed.alias("leaves").join(broadcast_if_small(trees, F.lit(1)).alias("trees"), same_tree)
    leaf = F.struct((F.col("row") - F.col("start")).alias("at"), "id", "leaf", "received")
    run = placed.groupBy("start", "size", "ordinal", F.floor((F.col("row") - F.col("start")) / FANOUT).alias("at")).agg(F.array_sort(F.collect_list(leaf)).alias("members"))
    bundles = run.withColumn("children", _joined(F.col("members.leaf"))).withColumn("width", F.ceil(F.col("size") / FANOUT))
    top = F.when(F.col("size") == 1, F.col("children")).otherwise(_parent_hash(F.col("children")))
    bundles = materialize(_linked(bundles.withColumn("hash", top).withColumn("level", F.lit(1)), count))

    levels = [bundles.select("start", "ordinal", "width", "at", "hash", "level")]
    width = -(-largest // FANOUT)
    while width > 1:
        levels.append(_grown(levels[-1], len(levels) + 1))
        width = -(-width // FANOUT)
    tops = levels[0].filter("width = 1")
    for level in levels[1:]:
        tops = tops.unionByName(level.filter("width = 1").select(tops.columns))
    tops = materialize(tops)
    over = tops.select(F.lit(0).cast("bigint").alias("start"), "ordinal", F.lit(count).alias("width"), F.col("ordinal").alias("at"), "hash")
    joined = [over]
    width = count
    while width > 1:
        one = joined[-1].withColumn("ordinal", F.lit(0).cast("bigint"))
        joined.append(_grown(one, _TOP + len(joined)))
        width = -(-width // FANOUT)
    root = (joined[-1].first() or {"hash": None})["hash"]

    inner = [_linked(level, count).select("node", "parent", "place", "children") for level in levels[1:] + joined[1:]]
    nodes = inner[0] if inner else bundles.select("node", "parent", "place", "children").limit(0)
    for more in inner[1:]:
        nodes = nodes.unionByName(more)
    up = F.transform("members", lambda m, i: _parent_hash(_swapped(F.col("children"), i, m["received"])))
    folded = F.when(F.col("size") == 1, F.col("members.received")).otherwise(up)
    starts = bundles.select("node", "parent", "place", folded.alias("folded"))
    climbed = materialize(rows.sparkSession.sql(_CLIMB, starts=starts, nodes=nodes)).withColumnRenamed("bundle", "node")

    subroots = tops.select("ordinal", F.col("hash").alias("subroot")).join(trees.select("ordinal", "tree"), "ordinal")
    each = bundles.join(climbed, "node").select("ordinal", "children", "above", "folded", F.posexplode("members").alias("i", "m"))
    proven = each.join(broadcast_if_small(materialize(subroots), F.lit(1)), "ordinal")
    siblings = F.concat(_swapped(F.col("children"), F.col("i"), F.lit(b"")), "above")
    folded_root = F.get("folded", F.col("i"))

    def text(hashes: Column) -> Column:
        return F.lower(F.hex(hashes))

    return proven.select(
        F.col("m.id").alias(id_col),
        F.col("tree").alias(tree_col),
        text(F.col("m.leaf")).alias("leaf"),
        text(F.col("subroot")).alias("subroot"),
        text(F.lit(root)).alias("root"),
        text(siblings).alias("proof"),
        text(folded_root).alias("folded_root"),
        (folded_root == F.lit(root)).alias("verified"),
    )
