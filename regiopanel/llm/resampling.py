"""Draws documents that look like a target corpus, by importance over hashed word features.

Words and pairs of words are hashed into buckets. A bucket's gain says how much more frequent it is in the
target than in the corpus, and a document's weight is the mean gain of its features. Weights plus
Gumbel noise are ranked, and the highest share is drawn, which samples without replacement.

The cutoff is found by a weighted median of medians. Every partition names the median of its
remaining keys, and their median, weighted by the keys left in each partition, has at least a quarter of all
remaining keys on either side. One side is discarded in each step; only the winners are ever sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiopanel.llm import textarrays as ta
from regiopanel.llm.numbering import numbered
from regiopanel.llm.scratch import schema_of, stored

BUCKETS = 10_000
#: Longer words are hashed one by one.
_LONG = 48
#: So many remaining keys are ordered at once.
FEW_KEYS = 10_000


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def crc32(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, before: np.ndarray | int = 0) -> np.ndarray:
    """CRC-32 of many byte ranges at once, each continuing from the checksum `before` it."""
    order = np.argsort(begins - ends, kind="stable")  # longest first
    at, size = begins[order], (ends - begins)[order]
    state = np.broadcast_to(np.asarray(before, np.uint32), len(begins))[order] ^ np.uint32(0xFFFFFFFF)
    long = int(np.searchsorted(-size, -_LONG))
    for k in range(long):
        state[k] = zlib.crc32(data[at[k] : at[k] + size[k]], int(state[k] ^ np.uint32(0xFFFFFFFF))) ^ 0xFFFFFFFF
    for j in range(int(size[long]) if long < len(size) else 0):
        going = slice(long, int(np.searchsorted(-size, -j)))
        now = state[going]
        state[going] = _CRC[(now ^ data[at[going] + j]) & 0xFF] ^ (now >> np.uint32(8))
    out = np.empty(len(begins), np.uint32)
    out[order] = state ^ np.uint32(0xFFFFFFFF)
    return out


def features(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature, the text that it is in, and the number of words of each text.
    Features are words in lower case (A-Z alone), and pairs of neighbours joined by a space."""
    data, at = ta.text_bytes(texts)
    data = ta.LOWER[data]
    w = ta.words(data, at, ta.ALPHANUMERIC, fold_case=False)
    rows, single = w.rows(), crc32(data, w.begins, w.ends)
    first = np.flatnonzero(rows[1:] == rows[:-1])
    state = single[first] ^ np.uint32(0xFFFFFFFF)
    spaced = _CRC[(state ^ np.uint32(0x20)) & 0xFF] ^ (state >> np.uint32(8)) ^ np.uint32(0xFFFFFFFF)
    double = crc32(data, w.begins[first + 1], w.ends[first + 1], spaced)
    return np.concatenate([single, double]) % np.uint32(buckets), np.concatenate([rows, rows[first]]), np.diff(w.first)


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of the column `text` fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in ta.slices([batch]):
                total += np.bincount(features(part.column("text"), buckets)[0], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the log of its share in the target over that in the corpus,
    rounded down. Every bucket counts one more than it has."""
    n, all_, wanted = float(len(corpus)), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (all_ + n) / ((s + 1.0) * (wanted + n)))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weighted(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight, the mean gain over the features rounded down, of each row."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)
    schema = schema_of(docs, ["doc_id"], "n_words long, n_features long, weight long")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slices(batches):
            bucket, row, words = features(part.column("text"), len(shared.value))
            n = np.bincount(row, minlength=part.num_rows)
            total = np.zeros(part.num_rows, np.int64)
            np.add.at(total, row, shared.value[bucket])
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(x, pa.int64()) for x in (words, n, total // np.maximum(n, 1)))], schema.names)

    return docs.select("doc_id", "text").mapInArrow(weigh, schema)


def noise(key: Column, seed: int) -> Column:
    """A repeatable draw from the Gumbel distribution for each key, times a thousand and rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("long") + F.lit(0.5)) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(uniform))).cast("long")


def cutoff(keys: DataFrame, wanted: int, few: int = FEW_KEYS) -> tuple | None:
    """The `wanted`-th smallest of the rows of `keys` (at least so many longs `a`, `b`, in this order)."""
    if wanted < 1:
        return None

    def medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column("a").to_numpy(), b.column("b").to_numpy()) for b in batches if b.num_rows]
        if parts:
            a, b = map(np.concatenate, zip(*parts))
            middle = np.lexsort((b, a))[(len(a) - 1) // 2]
            yield pa.RecordBatch.from_arrays([pa.array([a[middle]]), pa.array([b[middle]]), pa.array([len(a)])], ["a", "b", "n"])

    while True:
        found = sorted(tuple(r) for r in keys.mapInArrow(medians, "a long, b long, n long").collect())
        left = sum(n for *_, n in found)
        if left <= few:
            return sorted(map(tuple, keys.select("a", "b").collect()))[wanted - 1]
        reached = 0
        for a, b, n in found:
            reached += n
            if 2 * reached >= left:
                break
        pivot = (F.col("a") < a) | (F.col("a") == a) & (F.col("b") < b)
        same = (F.col("a") == a) & (F.col("b") == b)
        lower, equal = keys.agg(F.count_if(pivot), F.count_if(same)).first()
        if lower < wanted <= lower + equal:
            return a, b
        if wanted <= lower:
            keys = stored(keys.where(pivot))
        else:
            keys, wanted = stored(keys.where(~(pivot | same))), wanted - lower - equal


def resampled(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, seed: int = 7, buckets: int = BUCKETS) -> DataFrame:
    """For each row of `docs`: doc_id, n_features, weight, score and rank: 1, 2, 3, ... from the highest
    score for the `percent` % drawn of the rows with at least `least_words` words, null for others.

    Texts without words, null ones too, have weight 0. Ties go to the smaller doc_id; rows without a
    doc_id are scored but never drawn. Repeated rows count each; if the last place is tied among equal
    rows, the number drawn stays exact."""
    gain = gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    scored = stored(weighted(docs, gain).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)))
    able = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    wanted = percent * scored.where(able).count() // 100
    last = cutoff(stored(scored.where(able).select((-F.col("score")).alias("a"), F.col("doc_id").cast("long").alias("b"))), wanted)
    plain = ["doc_id", "n_features", "weight", "score"]
    if last is None:
        return scored.select(*plain, F.lit(None).cast("long").alias("rank"))
    drawn = able & ((-F.col("score") < last[0]) | (-F.col("score") == last[0]) & (F.col("doc_id") <= last[1]))
    ranked = numbered(scored.where(drawn).select(*plain), [F.desc("score"), F.asc("doc_id")], "number").withColumn("rank", F.when(F.col("number") < wanted, F.col("number") + 1)).drop("number")
    return ranked.unionByName(scored.where(~drawn).select(*plain, F.lit(None).cast("long").alias("rank")))
