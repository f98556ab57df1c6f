"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification, union-find.

A text is the set of its distinct five-word shingles. In a SuperMinHash signature each shingle
ranks all positions by a random permutation of its own, so the signature's entries are spread more
evenly than independent minima, and a shingle can stop as soon as its next rank cannot win.

Equal sets are one class from the start. Classes that share a band of signature entries form
candidate clusters; within a cluster the full sets are compared, block by block, and links join
the classes into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiopanel.llm import bloom
from regiopanel.llm import textarrays as ta
from regiopanel.llm.components import components
from regiopanel.llm.scratch import schema_of, stored

WORDS = 5
#: A pair of similarity 0.85 shares none of 32 bands of 7 entries with a probability of 4e-6, one of 0.8 with 5e-4.
BANDS, ROWS = 32, 7
BLOCK = 400


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, one after another, and where each begins."""
    data, at = ta.text_bytes(texts)
    w = ta.words(data, at, ta.NON_SPACE)
    hashes, starts = ta.shingles(w, WORDS)
    rows = w.rows()[starts]
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1]))[: len(hashes)]
    return hashes[new], np.searchsorted(rows[new], np.arange(len(texts) + 1))


def signatures(hashes: np.ndarray, first: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """SuperMinHash signatures (sets by `size`) of the sets bounded by `first`; inf for empty ones.

    Level j gives every element the j-th position of its permutation and the value j plus a random
    fraction. A set is done once all its entries are below j, as no later value can be smaller."""
    n = len(first) - 1
    out = np.full(n * size, np.inf)
    owner = np.repeat(np.arange(n), np.diff(first))
    state, positions = hashes, None
    for level in range(size):
        if level:
            worst = out.reshape(n, size).max(1)
            going = worst[owner] > level
            if not going.any():
                break
            if positions is None:  # most elements stop before they need a permutation of their own
                keep, state, owner, earlier = going, state[going], owner[going], at[going]
                positions = np.tile(np.arange(size, dtype=np.uint16), (len(owner), 1))
                rows = np.arange(len(owner))
                positions[rows, earlier], positions[:, 0] = positions[:, 0], earlier
            elif going.mean() < 0.7:
                state, owner, positions = state[going], owner[going], positions[going]
                rows = np.arange(len(owner))
        state = ta.mixed(state + np.uint64(0x9E3779B97F4A7C15))
        at = level + ((state >> np.uint64(32)) % np.uint64(size - level)).astype(np.int64)
        if positions is None:
            place = at
        else:
            place = positions[rows, at].astype(np.int64)
            positions[rows, at] = positions[:, level]
            positions[:, level] = place
        np.minimum.at(out, owner * size + place, level + (state & np.uint64(0xFFFFFFFF)).astype(float) / 2**32)
    return out.reshape(n, size)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of each signature."""
    entries = signature.reshape(len(signature), BANDS, ROWS).view(np.uint64)
    total = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(signature), 0)
    for j in range(ROWS):
        total = ta.mixed(total * np.uint64(0x9E3779B97F4A7C15) + entries[:, :, j])
    return total


def _names(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 128-bit name for each set, from sums over its elements."""
    sums = [np.append(np.uint64(0), np.cumsum(ta.mixed(hashes ^ np.uint64(salt)))) for salt in (0, 0x5DEECE66D)]
    return tuple((s[first[1:]] - s[first[:-1]]).view(np.int64) for s in sums)


def described(docs: DataFrame) -> DataFrame:
    """For each row of `docs`: doc_id, a row number, n_shingles, the set's name (a, b) and its bands."""
    schema = schema_of(docs, ["doc_id"], "row long, n_shingles long, a long, b long, bands array<long>")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for part in ta.slices(batches, limit=ta.SMALL_SLICE_BYTES):
            n = part.num_rows
            hashes, first = shingle_sets(part.column("text"))
            a, b = _names(hashes, first)
            some = np.diff(first) > 0
            keys = band_keys(signatures(hashes, np.append(0, first[1:][some])))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.arange(number, number + n)), pa.array(np.diff(first), pa.int64()), pa.array(a), pa.array(b),
                                              ta.lists(pa.array(keys.ravel().view(np.int64)), some * BANDS)], schema.names)
            number += n

    return docs.select("doc_id", "text").mapInArrow(describe, schema)


def _sets(docs: DataFrame) -> DataFrame:
    """The set's name, size and sorted shingles of each row."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slices(batches, limit=ta.SMALL_SLICE_BYTES):
            hashes, first = shingle_sets(part.column("text"))
            data = hashes.tobytes()
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, _names(hashes, first)), pa.array([data[8 * i : 8 * j] for i, j in zip(first, first[1:])], pa.binary())], schema.names)

    schema = schema_of(docs, ["doc_id"], "a long, b long, shingles binary")
    return docs.select("doc_id", "text").mapInArrow(read, schema)


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first one that it reaches over pairs whose intersection is at least `percent`
    % of their union. All intersections of the block come from products of its incidence matrix."""
    n = len(sets)
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), size)
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[column] > 1
    column, owner = np.unique(column[shared], return_inverse=True)[1], owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((n, n))
    width = 4096
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        i, j = np.searchsorted(column, (begin, begin + width))
        part = np.zeros((n, width), np.float32)
        part[owner[i:j], column[i:j] - begin] = 1
        common += part @ part.T
    near = 100 * common >= percent * (size[:, None] + size - common)
    root = np.arange(n)
    while True:
        lower = np.where(near, root, n).min(1)
        lower = np.minimum(lower, root)
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def _links(tasks: DataFrame, percent: int) -> DataFrame:
    """Links u, v that span the components within each task of (task, node, shingles)."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, nodes, sets = None, [], []

        def result() -> pa.RecordBatch:
            root = linked(sets, percent)
            at = np.flatnonzero(root != np.arange(len(root)))
            names = np.array(nodes, np.int64)
            return pa.RecordBatch.from_arrays([pa.array(names[at]), pa.array(names[root[at]])], ["u", "v"])

        for batch in batches:
            for key, node, shingles in zip(*(batch.column(c).to_pylist() for c in ("task", "node", "shingles"))):
                if key != task:
                    if len(nodes) > 1:
                        yield result()
                    task, nodes, sets = key, [], []
                nodes.append(node)
                sets.append(np.frombuffer(shingles, np.uint64))
        if len(nodes) > 1:
            yield result()

    return tasks.repartition("task").sortWithinPartitions("task", "node").select("task", "node", "shingles").mapInArrow(compare, "u long, v long")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """For each row of `docs`: doc_id, n_shingles, component_id (the smallest doc_id that it reaches
    over pairs of texts with 100 * intersection >= percent * union) and kept (it is that document).

    Texts with fewer than five words are one shingle; null and wordless texts have none and are
    linked with nothing. Rows with equal sets are one class, so copies never form pairs. Repeated
    rows each get a row and are all kept or all dropped.

    Clusters of up to BLOCK classes are compared in one task. Larger ones are first compared within
    blocks of neighbours; only if that leaves several components does every pair of blocks get a
    task of its own."""
    facts = stored(described(docs))
    some = facts.where("n_shingles > 0")
    classes = stored(some.groupBy("a", "b").agg(F.min("row").alias("node"), F.min_by("doc_id", "row").alias("doc_id"), F.min_by("bands", "row").alias("bands")))
    banded = classes.select("node", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    clusters = components(banded.join(hubs, "band").select(F.col("node").alias("u"), F.col("hub").alias("v")))
    members = classes.select("node", "doc_id", "a", "b").join(clusters, "node")
    wanted = bloom.build(members.select(F.xxhash64("doc_id").alias("key")), "key", members.count())
    again = _sets(docs.where(bloom.may_contain(wanted, F.xxhash64("doc_id"))))
    sets = stored(again.join(members.withColumnRenamed("doc_id", "member"), ["a", "b"]).where(F.col("doc_id").eqNullSafe(F.col("member")))
                  .select("root", "node", "shingles").dropDuplicates(["node"]))

    blocks = sets.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    placed = sets.join(blocks, "root", "left").withColumns({"blocks": F.coalesce("blocks", F.lit(1)), "block": F.pmod(F.xxhash64("node"), F.coalesce("blocks", F.lit(1))).cast("int")})
    near = stored(_links(placed.withColumn("task", F.xxhash64("root", "block")), percent))
    joined = components(near)
    if not blocks.isEmpty():
        named = placed.where("blocks > 1").join(joined.withColumnRenamed("root", "part"), "node", "left").withColumn("part", F.coalesce("part", "node"))
        open_ = named.groupBy("root").agg(F.min("part").alias("x"), F.max("part").alias("y")).where("x != y").select("root")
        other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
        pairs = placed.join(open_, "root", "left_semi").select("*", other).where("block != other")
        across = pairs.withColumn("task", F.xxhash64("root", F.least("block", "other"), F.greatest("block", "other")))
        joined = components(near.unionByName(_links(across, percent)))
    full = facts.join(classes.select("a", "b", "node"), ["a", "b"], "left").join(joined, "node", "left")
    named = full.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("root", "node")).otherwise(F.col("row")).alias("component"))
    least = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "component").select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def without_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The rows of `docs`, all columns, that are the first of their group of near copies. Texts that
    share a doc_id are judged each; equal rows count as one document and stay together."""
    key = F.struct("doc_id", F.xxhash64("text").alias("name"))
    kept = near_duplicates(docs.select(key.alias("doc_id"), "text"), percent).where("kept").select("doc_id").distinct()
    return docs.select(F.struct(*docs.columns).alias("doc"), key.alias("doc_id")).join(kept, "doc_id", "left_semi").select("doc.*")
