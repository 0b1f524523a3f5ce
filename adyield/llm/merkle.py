"""Merkle manifest of a document table: leaf digests, roots and a proof for every document.

Documents are the leaves of one tree per language; up to eight neighbours
share a parent, and the languages' roots form the tree above. A node starts
with the digests of its siblings and a pointer to its parent. Repeated
self-joins then let it take over its ancestor's pointer and siblings, which
doubles the distance each time until all point past the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adyield.llm.frames import written
from adyield.operators.dimensions import dense_keys

FANOUT_BITS = 3
FANOUT = 1 << FANOUT_BITS
# Nodes under one ancestor look it up in portions of so many leaves, so that no join key is hot.
PORTION_LEAVES = 1 << 15


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 over all fields, each as its byte count and value, or ``-`` where NULL."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[
        F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts
    ]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level.before, node, level.after), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 over all sibling digests of a path."""
    return F.sha2(F.array_join(F.flatten(F.transform(path, lambda level: F.array(level.before, level.after))), ""), 256)


def _siblings(digests: Column, index: Column) -> Column:
    """Digests left and right of one member (counted from 0) of a run."""
    return F.struct(
        F.array_join(F.slice(digests, 1, index), "").alias("before"),
        F.array_join(F.slice(digests, index + 2, FANOUT), "").alias("after"),
    )


def _parents(nodes: DataFrame, level: int) -> DataFrame:
    """One row per run of up to eight neighbours in a tree: their parent, with its members."""
    member = F.struct("place", "level", "first", "leaves", "digest", "subroot")
    runs = nodes.groupBy("tree", "nodes", F.shiftright("place", FANOUT_BITS).alias("run")).agg(
        F.sort_array(F.collect_list(member)).alias("members")
    )
    return runs.select(
        "tree", F.ceil(F.col("nodes") / FANOUT).alias("nodes"), F.col("run").alias("place"), F.lit(level).alias("level"),
        F.col("members")[0].getField("first").alias("first"),
        F.aggregate("members.leaves", F.lit(0).cast("long"), lambda total, n: total + n).alias("leaves"),
        F.sha2(F.array_join("members.digest", ""), 256).alias("digest"), F.lit(None).cast("string").alias("subroot"), "members",
    )


def _grow(nodes: DataFrame, level: int) -> tuple[list[DataFrame], list[DataFrame], int]:
    """Build all levels over ``nodes``; the levels, the finished roots and the last level's number."""
    levels, roots = [], []
    while True:
        roots.append(nodes.where("nodes = 1").drop("members"))
        wider = nodes.where("nodes > 1")
        if wider.isEmpty():
            return levels, roots, level
        level += 1
        nodes = written(_parents(wider, level), "merkle-level")
        levels.append(nodes)


def _union(frames: list[DataFrame]) -> DataFrame:
    whole = frames[0]
    for frame in frames[1:]:
        whole = whole.unionByName(frame)
    return whole


def _follow(pointers: DataFrame) -> DataFrame:
    """Let every node take over the pointer and the siblings of the ancestor it points to."""
    open_nodes = pointers.where("up_first IS NOT NULL").withColumn("portion", F.expr(f"first div {PORTION_LEAVES}"))
    ancestors = pointers.select(
        F.col("level").alias("up_level"), F.col("first").alias("up_first"), F.col("up_level").alias("next_level"),
        F.col("up_first").alias("next_first"), F.col("path").alias("rest"), F.col("subroot").alias("above"),
        F.explode(F.expr(f"sequence(first div {PORTION_LEAVES}, (first + leaves - 1) div {PORTION_LEAVES})")).alias("portion"),
    )
    moved = open_nodes.join(ancestors, ["up_level", "up_first", "portion"]).select(
        "level", "first", "leaves", F.coalesce("subroot", "above").alias("subroot"),
        F.col("next_level").alias("up_level"), F.col("next_first").alias("up_first"), F.concat("path", "rest").alias("path"),
    )
    return pointers.where("up_first IS NULL").unionByName(moved)


def prove_leaves(leaves: DataFrame) -> DataFrame:
    """Append ``subroot``, ``root`` and ``path`` to rows of ``doc_id``, ``lang`` and ``leaf``.

    ``path`` holds the digests left and right of the leaf and of each of its
    ancestors, the nearest first; it is empty for a single document. Within a
    language, leaves stand in order of id, rows without an id first and equal
    ids in order of ``leaf``; a NULL language comes first. Other columns pass
    through unless they are named like an added or working column (``at``,
    ``tree``, ``place``, ``nodes``, ``run``). An empty table gives no rows.
    """
    own = ["subroot", "root", "path", "at", "tree", "place", "nodes", "run", "key_level", "key_first", "tree_lang"]
    leaves = written(leaves.drop(*own), "merkle-leaves")
    if leaves.isEmpty():
        return leaves.selectExpr(
            "*", "'' subroot", "'' root", "CAST(array() AS array<struct<before: string, after: string>>) path"
        )
    order = [F.asc_nulls_first("lang"), F.asc_nulls_first("doc_id"), F.asc("leaf")]
    placed = dense_keys(leaves, order, "at")
    trees = placed.groupBy("lang").agg(F.min("at").alias("tree"), F.count("*").alias("nodes")).withColumnRenamed("lang", "tree_lang")
    placed = placed.join(trees, F.col("lang").eqNullSafe(F.col("tree_lang"))).drop("tree_lang")
    placed = written(placed.withColumn("place", F.col("at") - F.col("tree")), "merkle-places")

    bottom = placed.select(
        "tree", "nodes", "place", F.lit(0).alias("level"), F.col("at").alias("first"), F.lit(1).cast("long").alias("leaves"),
        F.col("leaf").alias("digest"), F.lit(None).cast("string").alias("subroot"),
    )
    levels, subroots, top = _grow(bottom, 0)
    tops = dense_keys(_union(subroots).drop("tree", "nodes", "place"), [F.asc("first")], "rank")
    tops = tops.select(
        F.lit(0).cast("long").alias("tree"), F.lit(tops.count()).cast("long").alias("nodes"), (F.col("rank") - 1).alias("place"),
        "level", "first", "leaves", "digest", F.col("digest").alias("subroot"),
    )
    upper, root, _ = _grow(tops, top)
    root = _union(root)

    pointers = root.selectExpr(
        "level", "first", "leaves", "subroot", "CAST(NULL AS int) up_level", "CAST(NULL AS long) up_first",
        "CAST(array() AS array<struct<before: string, after: string>>) path",
    )
    for number, parents in enumerate(levels + upper):
        if levels and not number:  # leaves find their siblings when they meet their parent below
            continue
        members = parents.select("level", "first", "members", F.posexplode("members").alias("index", "node"))
        pointers = pointers.unionByName(members.select(
            "node.level", "node.first", "node.leaves", "node.subroot", F.col("level").alias("up_level"), F.col("first").alias("up_first"),
            F.array(_siblings(F.col("members.digest"), F.col("index"))).alias("path"),
        ))
    pointers = written(pointers, "merkle-pointers")
    while not pointers.where("up_first IS NOT NULL").isEmpty():
        pointers = written(_follow(pointers), "merkle-pointers")

    parents = pointers.select(F.col("level").alias("key_level"), F.col("first").alias("key_first"), "subroot", "path")
    runs = levels[0].select(F.col("level").alias("key_level"), F.col("first").alias("key_first"), F.col("members.digest").alias("run")) if levels else None
    parents = parents.join(runs, ["key_level", "key_first"], "left") if runs is not None else parents.withColumn("run", F.lit(None).cast("array<string>"))
    within = F.col("place").bitwiseAND(F.lit(FANOUT - 1))
    keyed = placed.withColumn("key_level", (F.col("nodes") > 1).cast("int")).withColumn(
        "key_first", F.when(F.col("nodes") > 1, F.col("at") - within).otherwise(F.col("at"))
    )
    whole = F.when(F.col("run").isNull(), F.col("path")).otherwise(F.concat(F.array(_siblings(F.col("run"), within.cast("int"))), "path"))
    return keyed.join(parents, ["key_level", "key_first"]).select(
        *leaves.columns, "subroot", F.lit(root.first().digest).alias("root"), whole.alias("path")
    )
