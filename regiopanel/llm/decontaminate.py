"""Finds passages of benchmark items in documents by a prefix-filtered set join.

Every run of `window` words of an item (or a whole shorter item) is a set of short shingles. A text
that contains the run contains all of them, so looking for one is enough: the rarest over all
documents. Documents offer their occurrences of such shingles, the join pairs them with the runs,
position and length say where the run would have to lie, and its words are then compared.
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
from regiopanel.llm.scratch import schema_of, stored

SHINGLE = 3


def _words(texts: pa.Array) -> ta.Words:
    data, at = ta.text_bytes(texts)
    return ta.words(data, at, ta.ALPHANUMERIC)


def _grams(w: ta.Words, sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of the given numbers of words, and the index of the first word of each."""
    rest = np.repeat(w.first[1:], np.diff(w.first)) - np.arange(len(w.hashes))
    found = []
    for size in sizes:
        hashes, starts = ta.shingles(w, size)
        whole = rest[starts] >= size
        found.append((hashes[whole], starts[whole]))
    return tuple(np.concatenate(x) for x in zip(*found))


def item_windows(items: DataFrame, window: int) -> DataFrame:
    """The runs of each item: item_id, the run's word hashes, and its shingles in order."""
    schema = schema_of(items, ["item_id"], "words array<long>, grams array<long>")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slices(batches):
            w = _words(part.column("text"))
            row, counts = w.rows(), np.diff(w.first)
            size = np.minimum(counts, window)[row]
            starts = np.flatnonzero(np.arange(len(row)) + size <= w.first[1:][row])
            size = size[starts]
            small = np.minimum(size, SHINGLE)
            grams = np.zeros(int((size - small + 1).sum()), np.uint64)
            edges = np.cumsum(size - small + 1) - (size - small + 1)
            for k in np.unique(small):
                hashes, at = _grams(w, [int(k)])
                of = np.zeros(len(row), np.uint64)
                of[at] = hashes
                chosen = small == k
                grams[ta.ragged(edges[chosen], (size - small + 1)[chosen])] = of[ta.ragged(starts[chosen], (size - small + 1)[chosen])]
            yield pa.RecordBatch.from_arrays([part.column("item_id").take(pa.array(row[starts])), ta.lists(pa.array(w.hashes[ta.ragged(starts, size)].view(np.int64)), size),
                                              ta.lists(pa.array(grams.view(np.int64)), size - small + 1)], schema.names)

    return items.select("item_id", "text").mapInArrow(cut, schema)


def shingle_counts(docs: DataFrame, table: np.ndarray, sizes: list[int]) -> DataFrame:
    """How often each shingle that passes the filter occurs in all texts: gram, n."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slices(batches):
            hashes, _ = _grams(_words(part.column("text")), sizes)
            gram, n = np.unique(hashes[bloom.hits(shared.value, hashes)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(n, pa.int64())], ["gram", "n"])

    return docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _offered(docs: DataFrame, table: np.ndarray, sizes: list[int], window: int) -> DataFrame:
    """For each row of `docs`: doc_id, a row number, n_words, and its occurrences of shingles that
    pass the filter, each with the words that any run around it could have."""
    schema = schema_of(docs, ["doc_id"], "row long, n_words long, found array<struct<gram:long,at:long,first:long,near:array<long>>>")
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for part in ta.slices(batches):
            w = _words(part.column("text"))
            hashes, starts = _grams(w, sizes)
            hit = bloom.hits(shared.value, hashes)
            hit = hit[np.argsort(starts[hit], kind="stable")]
            hashes, starts = hashes[hit], starts[hit]
            row = np.searchsorted(w.first, starts, "right") - 1
            low, high = np.maximum(w.first[:-1][row], starts - window + 1), np.minimum(w.first[1:][row], starts + window)
            near = ta.lists(pa.array(w.hashes[ta.ragged(low, high - low)].view(np.int64)), high - low)
            found = pa.StructArray.from_arrays([pa.array(hashes.view(np.int64)), pa.array(starts - w.first[row]), pa.array(low - w.first[row]), near], ["gram", "at", "first", "near"])
            n = part.num_rows
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.arange(number, number + n)), pa.array(np.diff(w.first), pa.int64()), ta.lists(found, np.bincount(row, minlength=n))], schema.names)
            number += n

    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def contaminated_documents(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """For each row of `docs`: doc_id, n_words, n_hit (words inside an occurrence of a run), n_items
    (items with such runs), items_sha256 (of their ids, sorted as text) and contaminated.

    Words are letters, digits and non-ASCII characters, A-Z in lower case. Null and wordless texts
    contain nothing and, as items, match nothing; the runs of an item without an id count as hits
    but not as an item. Repeated rows each get a row."""
    runs = stored(item_windows(items, window).withColumn("run", F.xxhash64("item_id", "words")).distinct())
    grams = runs.select("run", F.size("words").alias("size"), F.posexplode("grams").alias("offset", "gram"))
    sizes = [int(r["s"]) for r in grams.select(F.least("size", F.lit(SHINGLE)).alias("s")).distinct().collect()]  # three at most
    if not sizes:
        sizes = [SHINGLE]
    all_grams = grams.select("gram").distinct()
    counts = shingle_counts(docs, bloom.build(all_grams, "gram", all_grams.count()), sizes)
    rarest = stored(grams.join(counts, "gram").groupBy("run").agg(F.min(F.struct("n", "gram", "offset")).alias("rarest"), F.count("*").alias("present"))
                    .join(runs, "run").where(F.col("present") == F.size("grams"))  # else no text has the whole run
                    .select("item_id", "words", "rarest.gram", "rarest.offset"))
    sought = rarest.select("gram").distinct()
    offered = stored(_offered(docs, bloom.build(sought, "gram", sought.count()), sizes, window))
    start, size = F.col("at") - F.col("offset"), F.size("words")
    held = (offered.select("row", "n_words", F.explode("found").alias("f")).select("row", "n_words", "f.*").join(rarest, "gram")
            .where((start >= F.col("first")) & (start + size <= F.col("n_words")))
            .where(F.slice("near", (start - F.col("first") + 1).cast("int"), size) == F.col("words")))
    spans = F.sort_array(F.collect_set(F.struct(start.alias("start"), (start + size).alias("end"))))
    union = F.aggregate("spans", F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")), lambda a, x: F.struct(
        F.greatest(a["end"], x["end"]).alias("end"), (a["n"] + F.greatest(x["end"] - F.greatest(a["end"], x["start"]), F.lit(0).cast("long"))).alias("n")), lambda a: a["n"])
    by_row = (held.groupBy("row").agg(spans.alias("spans"), F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("ids"))
              .select("row", union.alias("n_hit"), "ids"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (offered.select("doc_id", "row", "n_words").join(by_row, "row", "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce(F.size("ids"), F.lit(0)).cast("long").alias("n_items"),
                    F.sha2(F.coalesce(F.array_join("ids", ","), F.lit("")), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated")))


def clean_documents(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """The rows of `docs`, all columns, that hold no run of any item. Texts that share a doc_id are
    judged each."""
    key = F.struct("doc_id", F.xxhash64("text").alias("name"))
    found = contaminated_documents(docs.select(key.alias("doc_id"), "text"), items, window).where("contaminated").select("doc_id").distinct()
    return docs.select(F.struct(*docs.columns).alias("doc"), key.alias("doc_id")).join(found, "doc_id", "left_anti").select("doc.*")
