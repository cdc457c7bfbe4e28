"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are the leaves of one tree per group; eight neighbours at a time become the
digest of their digests until one is left, and the groups' digests become the root
in the same way.  The built levels are stored as rows that name their parent.  To
check a dataset against its root, a recursive query climbs from every leaf to the
root: it gathers the digests beside the path and folds the digest found now into
the ones above it, so a changed row shows without reading any other row.

Eight leaves with one parent share the rest of their path and climb together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.storage import stored

#: Nodes that become one node of the next level.
FAN = 8
#: Name of the tree above the groups; those are named "" (null) or "=" and their value.
TOP = "root"

# Every pass goes one level up; the result is reached where no parent is left.
CLIMB_SQL = f"""
WITH RECURSIVE climb AS (
  SELECT family, up, place, folded, '' AS above FROM {{families}}
  UNION ALL
  SELECT family, up, place, transform(folded, f -> sha2(concat(head, f, tail), 256)), concat(above, head, tail)
  FROM (SELECT c.family, r.up, r.place, c.folded, c.above,
               array_join(slice(r.kids, 1, c.place), '') AS head, array_join(slice(r.kids, c.place + 2, {FAN}), '') AS tail
        FROM climb c JOIN {{runs}} r ON c.up = r.run)
)
SELECT family, folded, above FROM climb WHERE up IS NULL
"""


def row_digest(*values: Column) -> Column:
    """SHA-256 (hex) of a row: for each value ``-`` if null, else its UTF-8 length, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """``rows`` with their place in their group (``at``, from 0) and the group's size (``n``).

    Rows are sorted over ranges and counted per range, so a large group spreads over many tasks.
    """
    lines = stored(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                   .withColumn("_line", F.monotonically_increasing_id()).withColumn("_range", F.shiftright("_line", 33)), "manifest-order")
    every = Window.partitionBy(group)
    ranges = lines.groupBy(group, "_range").agg(F.min("_line").alias("_first"), F.count("*").alias("_size")).select(
        group, "_range", (F.sum("_size").over(every.orderBy("_range")) - F.col("_size") - F.col("_first")).alias("_shift"),
        F.sum("_size").over(every).alias("n"))
    return lines.join(ranges, [group, "_range"]).withColumn("at", F.col("_line") + F.col("_shift")).drop("_range", "_line", "_shift")


def _key(tree: Column, level: Column, at: Column) -> Column:
    return F.struct(tree.alias("tree"), level.cast("int").alias("level"), at.cast("long").alias("at"))


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """All levels above ``tree, at, n, digest``, lowest first: ``tree, level, at, n, kids, digest``."""
    left = nodes.agg(F.max("n")).first()[0] or 1
    found = []
    while left > 1:
        parent = F.floor(F.col("at") / FAN).alias("at")
        nodes = stored(nodes.where("n > 1").groupBy("tree", parent).agg(
            F.ceil(F.first("n") / FAN).alias("n"), F.array_sort(F.collect_list(F.struct("at", "digest")))["digest"].alias("kids")).select(
            "tree", F.lit(len(found) + 1).alias("level"), "at", "n", "kids", F.sha2(F.array_join("kids", ""), 256).alias("digest")), "manifest-level")
        found.append(nodes)
        left = -(-left // FAN)
    return found


@dataclass
class Manifest:
    """``leaves`` have their ``row``, ``up`` (their parent) and ``place`` (beside their siblings);
    ``runs`` have ``run``, ``kids`` and the same; ``subroots`` hold the digest of each tree."""

    leaves: DataFrame
    runs: DataFrame
    subroots: DataFrame
    root: str | None


def build(rows: DataFrame, group: str, key: str) -> Manifest:
    """Manifest of ``rows``, each with its ``digest``: a tree per value of ``group``, its leaves by rising ``key``.

    Null groups form the first tree, null keys come first, and rows with equal keys
    are ordered by digest.  A table without rows has no root.
    """
    # a row's own columns stay together, whatever their names
    named = rows.select(F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"), "digest",
                        F.struct(*rows.columns).alias("row"))
    leaves = stored(numbered(named, "tree", f"row.{key}", "digest"), "manifest-leaves")
    lower = _levels(leaves)
    tops = leaves.where("n = 1").select("tree", "digest")
    for level in lower:
        tops = tops.unionByName(level.where("n = 1").select("tree", "digest"))
    tops = stored(numbered(tops.select(F.lit(TOP).alias("_all"), "tree", "digest"), "_all", "tree"), "manifest-subroots")
    upper = _levels(tops.select(F.lit(TOP).alias("tree"), "at", "n", "digest"))
    above = tops.select("tree", F.col("at").alias("_at"), F.col("n").alias("_n"))

    def linked(nodes: DataFrame, level: Column) -> DataFrame:
        """Name the parent: the next run of the tree, for its last node a run above the trees, none for the root."""
        last = F.col("n") == 1
        up = F.when(~last, _key(F.col("tree"), level + 1, F.floor(F.col("at") / FAN))).when(
            F.col("_n") > 1, _key(F.lit(TOP), F.lit(1), F.floor(F.col("_at") / FAN)))
        return nodes.join(above, "tree", "left").withColumn("up", up).withColumn(
            "place", (F.when(last, F.col("_at")).otherwise(F.col("at")) % FAN).cast("int")).drop("_at", "_n")

    leaves = linked(leaves, F.lit(0))
    nodes = [linked(level, F.col("level")) for level in (*lower, *upper)]
    empty = leaves.sparkSession.createDataFrame([], "run struct<tree:string,level:int,at:bigint>, kids array<string>, digest string, "
                                                    "up struct<tree:string,level:int,at:bigint>, place int")
    runs = empty
    for level in nodes:
        runs = runs.unionByName(level.select(_key(F.col("tree"), F.col("level"), F.col("at")).alias("run"), "kids", "digest", "up", "place"))
    runs = stored(runs, "manifest-runs")
    tip = runs.where("up IS NULL").select("digest").unionByName(leaves.where("up IS NULL").select("digest")).first()
    return Manifest(leaves, runs, tops.select("tree", F.col("digest").alias("subroot")), tip and tip[0])


def prove(manifest: Manifest, found: str, *keep: str) -> DataFrame:
    """Check every leaf's digest in column ``found`` against the root.

    Returns the ``keep`` columns, ``subroot``, ``root``, ``proof_sha256`` (of the
    digests beside the leaf's path, from the bottom up), ``folded_root`` (the root
    that ``found`` leads to) and ``verified``.
    """
    spark = manifest.leaves.sparkSession
    members = manifest.leaves.groupBy("up").agg(F.collect_list(F.struct(
        "place", "tree", F.col(f"row.{found}").alias("found"), F.struct(*[f"row.{c}" for c in keep]).alias("row"))).alias("members"))
    runs = manifest.runs.select(F.col("run").alias("_run"), "kids", F.col("up").alias("_up"), F.col("place").alias("_place"))

    def beside(kids: Column, place: Column) -> tuple[Column, Column]:
        return F.array_join(F.slice(kids, 1, place), ""), F.array_join(F.slice(kids, place + 2, FAN), "")

    def fold(m: Column) -> Column:
        head, tail = beside(F.col("kids"), m["place"])
        return F.when(F.col("kids").isNull(), m["found"]).otherwise(F.sha2(F.concat(head, m["found"], tail), 256))

    families = stored(members.join(runs, F.col("up") == F.col("_run"), "left").select(
        F.monotonically_increasing_id().alias("family"), "members", "kids", F.col("_up").alias("up"), F.col("_place").alias("place"),
        F.transform("members", fold).alias("folded")), "manifest-families")
    climbed = _climb(spark, families.select("family", "up", "place", "folded"), manifest.runs)
    leaf = F.explode(F.arrays_zip("members", climbed["folded"].alias("folded"))).alias("_leaf")
    head, tail = beside(F.col("kids"), F.col("_leaf.members.place"))
    rows = families.drop("folded").join(climbed, "family").select("kids", "above", leaf).select(
        F.col("_leaf.members.row"), F.col("_leaf.members.tree"), F.lit(manifest.root).alias("root"),
        F.sha2(F.concat(F.coalesce(head, F.lit("")), F.coalesce(tail, F.lit("")), "above"), 256).alias("proof_sha256"),
        F.col("_leaf.folded").alias("folded_root"))
    return rows.join(manifest.subroots, "tree").select(
        *[f"row.{c}" for c in keep], "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def _climb(spark, families: DataFrame, runs: DataFrame) -> DataFrame:
    """The folded roots and upper siblings of all families.  The usual limit on rows of a recursion is lifted for it."""
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        return stored(spark.sql(CLIMB_SQL, families=families, runs=runs), "manifest-climb")
    finally:
        spark.conf.set(limit, before)
