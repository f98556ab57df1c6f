"""A Merkle tree over a dataset: one digest that stands for every row, and a proof for each.

Rows are the leaves of one tree for each group (such as a language), in the order of their keys;
the groups' roots are the leaves of a last tree. All trees are cut into aligned blocks of 2^HEIGHT
neighbours, so that every level of blocks is one Spark job whose tasks hold one block at a time.

Trees are persistent. A leaf that was received in another form than the sealed one makes a new version of its
tree, which copies the leaf's ancestors only and shares every other node. The copying goes on
above the block along the path that the upper trees hand down, so no task has to collect the
versions of other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiopanel.llm.numbering import numbered
from regiopanel.llm.scratch import stored

HEIGHT = 10
#: Groups up to this number are sent to every executor.
FEW_GROUPS = 10_000
_PATH = "array<struct<left: string, right: string>>"


def leaf_digest(*columns: Column | str) -> Column:
    """SHA-256 over the columns: each as its UTF-8 length, a colon and its value, or `-` for null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def digest(*nodes: str) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def tree(leaves: list[str], height: int | None = None) -> list[list[str]]:
    """The levels of the tree over `leaves`: up to its root, or `height` levels above them."""
    levels = [leaves]
    while len(levels[-1]) > 1 if height is None else len(levels) <= height:
        below = levels[-1]
        levels.append([digest(*below[i : i + 2]) for i in range(0, len(below), 2)])
    return levels


def siblings(levels: list[list[str]], i: int) -> list[dict[str, str | None]]:
    """What lies left and right of leaf i and of each of its ancestors below the root."""
    path = []
    for level in levels[:-1]:
        other = level[i ^ 1] if i ^ 1 < len(level) else None
        path.append({"left": other if i & 1 else None, "right": None if i & 1 else other})
        i >>= 1
    return path


def version(levels: list[list[str]], i: int, leaf: str, above: list[dict[str, str | None]], root: str) -> str:
    """The root after leaf i became `leaf`: ancestors are copied until one equals the node that is
    there, which then is shared with everything above it."""
    node = leaf
    for k, step in enumerate([*siblings(levels, i), *above]):
        if k < len(levels) and node == levels[k][i >> k]:
            return root
        node = digest(step["left"] or "", node, step["right"] or "")
    return node


def _few(df: DataFrame) -> DataFrame:
    """`df`, which has one row for each group, marked for a broadcast if it is small."""
    return F.broadcast(df) if df.limit(FEW_GROUPS + 1).count() <= FEW_GROUPS else df


def _positions(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """`rows` with `at`, their place in their group in this order."""
    placed = numbered(rows, [group, *order])
    starts = stored(placed.groupBy(F.col(group).alias("of")).agg(F.min("number").alias("start")))
    return placed.join(_few(starts), F.col(group).eqNullSafe(F.col("of"))).withColumn("at", F.col("number") - F.col("start")).drop("of", "number", "start")


def _roots(nodes: DataFrame, height: int) -> tuple[list[DataFrame], DataFrame]:
    """The stored levels of blocks over `nodes` (tree, at, node), and the root of each tree. A
    block has its place, its nodes in order and whether it is the only one of its tree."""
    levels, done = [], None
    while True:
        block = F.shiftright("at", height)
        sizes = nodes.groupBy("tree").agg((F.max("at") < 1 << height).alias("only"))
        grouped = nodes.groupBy("tree", block.alias("block")).agg(F.transform(F.sort_array(F.collect_list(F.struct("at", "node"))), lambda x: x.node).alias("nodes"))
        full = grouped.join(_few(sizes), "tree")

        @F.pandas_udf("string")
        def top(all_nodes, only):
            return only.__class__([tree(list(x), None if o else height)[-1][0] for x, o in zip(all_nodes, only)])

        blocks = stored(full.withColumn("root", top("nodes", "only")))
        levels.append(blocks)
        roots = blocks.where("only").select("tree", "root")
        done = roots if done is None else done.unionByName(roots)
        nodes = blocks.where("not only").select("tree", F.col("block").alias("at"), F.col("root").alias("node"))
        if nodes.isEmpty():
            return levels, stored(done)


def _handed_down(levels: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """For every node at the foot of `levels` (tree, at): the path from it to the last root.
    `above` has the path of each tree."""
    @F.pandas_udf(f"array<struct<at: long, path: {_PATH}>>")
    def paths(blocks, all_nodes, only, upper):
        out = []
        for block, nodes, o, rest in zip(blocks, all_nodes, only, upper):
            levels_ = tree(list(nodes), None if o else height)
            out.append([{"at": (block << height) + i, "path": [*siblings(levels_, i), *rest]} for i in range(len(nodes))])
        return blocks.__class__(out)

    down = None
    above = _few(above)
    for blocks in reversed(levels):
        alone = blocks.where("only").join(above, "tree")
        upper = alone if down is None else alone.unionByName(blocks.where("not only").join(down.withColumnRenamed("at", "block"), ["tree", "block"]).select(*alone.columns))
        down = stored(upper.select("tree", F.explode(paths("block", "nodes", "only", "path")).alias("x")).select("tree", "x.at", "x.path"))
    return down


def proofs(rows: DataFrame, height: int = HEIGHT) -> DataFrame:
    """For each of `rows` (doc_id, group, leaf, received: the digest of the row as received): doc_id,
    leaf, subroot of its group, root, proof_sha256 over the nodes beside its path, folded_root (the
    root that the received row leads to) and verified (whether that is the root).

    Leaves of a group lie by doc_id, rows without one first; a null group is one like others, and comes
    first. Repeated rows are leaves each. A row without `received` counts as not received and fails."""
    leaves = _positions(rows.select("doc_id", "group", "leaf", "received"), "group", "doc_id", "leaf", "received")
    names = stored(leaves.where("at = 0").select("group"))
    trees = numbered(names, ["group"], "tree")
    named = _few(trees.withColumnRenamed("group", "of"))
    leaves = stored(leaves.join(named, F.col("group").eqNullSafe(F.col("of"))).select("tree", "at", "doc_id", "leaf", "received"))
    levels, subroots = _roots(leaves.select("tree", "at", F.col("leaf").alias("node")), height)
    last, top = _roots(stored(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("at"), F.col("root").alias("node"))), height)
    root = top.first()
    nothing = top.select("tree", F.array().cast(_PATH).alias("path"))
    above = _handed_down(last, nothing, height).select(F.col("at").alias("tree"), "path")
    lowest = levels[0].select("tree", "block", "only")
    paths = lowest.where("only").join(_few(above), "tree")
    if len(levels) > 1:
        higher = _handed_down(levels[1:], above, height).withColumnRenamed("at", "block")
        paths = paths.unionByName(lowest.where("not only").join(higher, ["tree", "block"]))
    whole = root.root if root else ""
    blocks = (leaves.groupBy("tree", F.shiftright("at", height).alias("block")).agg(F.sort_array(F.collect_list(F.struct("at", "leaf", "received", "doc_id"))).alias("rows"))
              .join(paths, ["tree", "block"]).join(_few(subroots.withColumnRenamed("root", "subroot")), "tree"))
    result = "leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows_, only, path, subroot in zip(*(batch.column(c) for c in ("rows", "only", "path", "subroot"))):
                rows_, path, subroot = rows_.values, path.as_py(), subroot.as_py()
                sealed = rows_.field("leaf").to_pylist()
                levels_ = tree(sealed, None if only.as_py() else height)
                out = []
                for i, (leaf, got) in enumerate(zip(sealed, rows_.field("received").to_pylist())):
                    beside = [x["left"] or x["right"] or "" for x in [*siblings(levels_, i), *path]]
                    folded = None if got is None else version(levels_, i, got, path, whole)
                    out.append((leaf, subroot, whole, digest(*beside), folded, folded == whole))
                yield pa.RecordBatch.from_arrays([rows_.field("doc_id"), *map(pa.array, zip(*out))], schema.names)

    schema = type(rows.schema)([rows.schema["doc_id"], *type(rows.schema).fromDDL(result)])
    return blocks.select("rows", "only", "path", "subroot").mapInArrow(fold, schema)
