"""A hash tree over the rows of a table, and proofs that rows are unchanged.

Every row is a leaf. The leaves of a group (a source, say) form a tree in the
order of their ids, and the roots of the groups form one more tree above them.
Each node hashes a run of up to ``FANOUT`` neighbours, so the root changes with
any value of any row, and a row is checked against it with the hashes of its
siblings alone.

The levels are stored as node rows that name their parent. A recursive query
then climbs from the leaves to the root, gathers the siblings that it passes, and
folds the hash of each row as it is found now into a root of its own. The
leaves of a run pass the same siblings above it, so they climb together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowaudit.llm.storage import saved

#: Neighbours that one node hashes.
FANOUT = 16
#: Levels of fewer nodes than this are stored several times, so that no row of
#: them meets a large part of all leaves when the climb joins with it.
SPREAD = 4096
#: Setting of the number of rows that a recursive query may return.
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

#: Columns of ``prove``, for ids that are numbers.
PROOFS = "id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"

# Hashes travel as bytes, which are half as long as their text.
CLIMB_SQL = f"""
WITH RECURSIVE climb AS (
  SELECT run, node, size, folded, X'' AS passed, subroot FROM {{starts}}
  UNION ALL
  SELECT c.run, n.parent, n.parent_size,
         transform(c.folded, found -> unhex(sha2(concat(n.before, lower(hex(found)), n.after), 256))),
         concat(c.passed, unhex(concat(n.before, n.after))), coalesce(c.subroot, n.subroot)
  FROM climb c JOIN {{nodes}} n ON c.node = n.node AND pmod(xxhash64(c.run), greatest(1, {SPREAD} div c.size)) = n.copy)
SELECT run, folded, passed, subroot FROM climb WHERE node = :root
"""


@dataclass(frozen=True)
class Manifest:
    """A stored hash tree.

    ``runs`` has a row for each run of leaves, with its members in order. ``nodes``
    has one for every node below the root, with its parent and the hashes of its siblings.
    """

    runs: DataFrame
    nodes: DataFrame
    groups: int
    root_node: str
    root: str


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def row_hash(columns: Sequence[str], found: Mapping[str, Column] | None = None) -> Column:
    """Hash of a row: each value with its number of UTF-8 bytes before it, or ``-`` for null.

    ``found`` gives columns other values than the stored ones.
    """
    values = [(found or {}).get(name, F.col(name)).cast("string") for name in columns]
    return _digest(F.concat(*(F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-")) for value in values)))


def _placed(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree`` by the given order, from 0, and its ``size``.

    The rows are sorted in ranges, so many tasks number a large tree.
    """
    keys = ["tree", *order]
    ranges = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("number", F.monotonically_increasing_id())
    ranges = saved(ranges.withColumn("range", F.shiftright("number", 33)), "tree-order")
    parts = ranges.groupBy("tree", "range").agg(F.min("number").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("range")) - F.col("n")
    parts = parts.select(F.col("tree").alias("_tree"), F.col("range").alias("_range"), (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    placed = ranges.join(parts, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("range") == F.col("_range")))
    return placed.withColumn("place", F.col("number") + F.col("shift")).drop("number", "range", "_tree", "_range", "shift")


def _runs(nodes: DataFrame, *values: str) -> DataFrame:
    """The runs of neighbours on a level, with their members in order."""
    members = F.array_sort(F.collect_list(F.struct("place", *values))).alias("members")
    return nodes.groupBy("tree", "size", F.floor(F.col("place") / FANOUT).alias("place")).agg(members)


def _joined(members: Column) -> Column:
    return F.array_join(F.transform(members, lambda member: member["hash"]), "")


def _beside(at: Column) -> tuple[Column, Column]:
    """Hashes of the members before and after the one at ``at`` (from 0)."""
    return _joined(F.slice("members", F.lit(1), at)), _joined(F.slice("members", at + 2, F.lit(FANOUT)))


def _parent(name: str) -> Column:
    return F.concat_ws(":", F.lit(name), "place", "tree")


def _levels(nodes: DataFrame, name: str, above: int) -> tuple[list[DataFrame], DataFrame]:
    """The nodes below a parent, level by level, and the roots of all trees.

    ``nodes`` is the lowest level: tree, place, size (nodes on the level), node and
    hash. ``above`` is the size of the level on which the roots are nodes in turn.
    """
    levels, roots = [], nodes.where("size = 1")
    most = nodes.agg(F.max("size")).first()[0] or 0
    while most > 1:
        most = -(-most // FANOUT)
        runs = saved(_runs(nodes.where("size > 1"), "node", "hash"), "tree-level")
        parent, size = _parent(f"{name}{len(levels)}"), F.ceil(F.col("size") / FANOUT)
        before, after = _beside(F.col("at"))
        below = runs.select("*", F.posexplode("members").alias("at", "member"))
        parent_size = F.when(size > 1, size).otherwise(above)
        levels.append(
            below.select("member.node", "member.hash", "size", before.alias("before"), after.alias("after"), parent.alias("parent"), parent_size.alias("parent_size"))
        )
        nodes = runs.select("tree", "place", size.alias("size"), parent.alias("node"), _digest(_joined("members")).alias("hash"))
        roots = roots.unionByName(nodes.where("size = 1"))
    return levels, roots


def build(leaves: DataFrame) -> Manifest | None:
    """The hash tree of ``leaves``, or None if there are none.

    Columns: ``tree`` (the row's group; null is a group too, before all others),
    ``id``, ``hash``, and ``found``, the hash of the row as it is now, or null where that
    is the same. Leaves of one id are put in order of their hashes, so ids may repeat or be null.
    """
    placed = _placed(saved(leaves.select("tree", "id", "hash", "found"), "leaves"), "id", "hash")
    runs = _runs(placed, "id", "hash", "found")
    # A leaf without neighbours is the root of its tree itself.
    lone, size = F.col("size") == 1, F.ceil(F.col("size") / FANOUT)
    node_hash = F.when(lone, F.col("members")[0]["hash"]).otherwise(_digest(_joined("members")))
    runs = saved(runs.select("tree", "place", size.alias("size"), "members", _parent("run").alias("node"), node_hash.alias("hash")), "leaf-runs")
    groups = runs.where("place = 0").count()
    if not groups:
        return None
    lower, subroots = _levels(runs.drop("members"), "level", groups)
    tops = _placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "node", "hash"), "group")
    upper, root = _levels(tops.drop("group"), "top", 1)
    top = root.first()
    # The lowest upper level holds the roots of the groups.
    none = F.lit(None).cast("string")
    levels = [level.withColumn("subroot", none) for level in lower] + [level.withColumn("subroot", none if i else F.col("hash")) for i, level in enumerate(upper)]
    if not levels:
        levels = [runs.select("node", "size", *(none.alias(name) for name in ("before", "after", "parent", "hash", "subroot")), F.col("size").alias("parent_size")).limit(0)]
    copies = F.sequence(F.lit(0), F.greatest(F.lit(1), F.floor(SPREAD / F.col("size"))) - 1)
    nodes = reduce(DataFrame.unionByName, levels).withColumn("copy", F.explode(copies)).drop("hash", "size")
    return Manifest(runs, saved(nodes, "tree-nodes"), groups, top["node"], top["hash"])


def prove(manifest: Manifest) -> DataFrame:
    """Every leaf with its proof, and whether the row as it is now still leads to the root.

    Columns: ``id``; ``leaf``, ``subroot`` (of its group) and ``root`` as stored;
    ``proof_sha256``, the hash of all siblings on the way up, level by level; and
    ``folded_root``, computed from the row as it is now and those siblings.
    """
    spark, runs = manifest.runs.sparkSession, manifest.runs
    alone = (F.col("size") == 1) & (F.size("members") == 1)

    def folded(member: Column, at: Column) -> Column:
        before, after = _beside(at)
        now = F.coalesce(member["found"], member["hash"])
        return F.unhex(F.when(alone, now).otherwise(_digest(F.concat(before, now, after))))

    starts = runs.withColumn("folded", F.transform("members", folded)).select(
        F.col("node").alias("run"),
        "node",
        F.when(F.col("size") > 1, F.col("size")).otherwise(manifest.groups).alias("size"),
        "folded",
        F.when(F.col("size") == 1, F.col("hash")).alias("subroot"),
    )
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        climbed = saved(spark.sql(CLIMB_SQL, starts=starts, args={"root": manifest.root_node}, nodes=manifest.nodes), "proofs")
    finally:
        spark.conf.set(ROW_LIMIT, limit)

    before, after = _beside(F.col("at"))
    leaves = runs.join(climbed, F.col("node") == F.col("run")).select("*", F.posexplode("members").alias("at", "member"))
    root = F.lit(manifest.root)
    proven = leaves.select(
        F.col("member.id").alias("id"),
        F.col("member.hash").alias("leaf"),
        F.coalesce("subroot", root).alias("subroot"),
        root.alias("root"),
        _digest(F.concat(before, after, F.lower(F.hex("passed")))).alias("proof_sha256"),
        F.lower(F.hex(F.get("folded", F.col("at")))).alias("folded_root"),
    )
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))
