"""Removes lines that many documents repeat, such as menus, notices and footers.

Two Bloom filters find the lines worth a closer look: the first takes hashes seen once, the second
those seen again. Each task keeps both for its own range of hashes, so the first may grow with the
corpus and never leaves its task. Of the second, only what repeats is sent to every executor; it
tells apart the lines that can't repeat, which are never shuffled. For the suspected rest, documents
are counted exactly, and the last document with a line is found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiopanel.llm import textarrays as ta
from regiopanel.llm.scratch import schema_of, stored

_LINE = ~ta._byte_set((0x0A, 0x0A))
#: Hashes that a task remembers in order not to send them again.
_RECENT = 1 << 16
#: 64-bit words of the largest second filter that is sent to executors (64 MB).
LARGEST_WORDS = 1 << 23
#: A line in this share of all suspected places is common; there are at most as many such lines.
COMMON = 1000


def line_keys(texts: pa.Array, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lines of at least `least` code points, without white space at both ends and with A-Z in lower
    case: hash, text, line number in that text, begin and end in the bytes of all texts."""
    data, at = ta.text_bytes(texts)
    breaks = np.flatnonzero(data == 0x0A)
    begins = np.append(0, breaks[:-1] + 1) if len(breaks) else breaks
    solid = np.flatnonzero(ta.NON_SPACE[data])
    low, high = np.searchsorted(solid, begins), np.searchsorted(solid, breaks)
    some = np.flatnonzero(high > low)
    begin, end = solid[low[some]], solid[high[some] - 1] + 1
    edge = np.zeros(len(data) + 1, np.int8)
    edge[begin] += 1
    edge[end] -= 1
    inside = np.cumsum(edge[:-1], dtype=np.int8).view(bool)
    w = ta.words(np.where(inside, data, np.uint8(0x0A)), at, _LINE)  # each line is one word
    points = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    long = np.flatnonzero(points[end] - points[begin] >= least)
    row = np.searchsorted(at, begin[long], "right") - 1
    first = np.searchsorted(begins, at[:-1])
    return w.hashes[long], row, some[long] - first[row], begin[long], end[long]


def _unique(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Indexes of the first of equal hashes in each row."""
    return np.unique(ta.mixed(hashes) ^ ta.mixed(rows.astype(np.uint64)), return_index=True)[1]


def _bits(hashes: np.ndarray) -> np.ndarray:
    """The five bits of a 64-bit word that a hash sets."""
    out = np.zeros(len(hashes), np.uint64)
    for j in range(5):
        out |= np.uint64(1) << ((hashes >> np.uint64(6 * j)) & np.uint64(63))
    return out


def _seen_again(batches: Iterator[pa.RecordBatch], words: int, shards: int) -> Iterator[pa.RecordBatch]:
    """The two filters over all hashes of some shards; yields the words of the second."""
    state: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        hashes, n = np.unique(batch.column("hash").to_numpy().view(np.uint64), return_counts=True)
        place = (hashes >> np.uint64(32)) % np.uint64(words * shards)
        shard, word, bits = (place // np.uint64(words)).astype(int), (place % np.uint64(words)).astype(int), _bits(hashes)
        for s in np.unique(shard):
            once, again = state.setdefault(int(s), (np.zeros(words, np.uint64), np.zeros(words, np.uint64)))
            at = np.flatnonzero(shard == s)
            repeat = at[(n[at] > 1) | (once[word[at]] & bits[at] == bits[at])]
            np.bitwise_or.at(again, word[repeat], bits[repeat])
            np.bitwise_or.at(once, word[at], bits[at])
    for s, (_, again) in state.items():
        at = np.flatnonzero(again)
        yield pa.RecordBatch.from_arrays([pa.array(at + s * words), pa.array(again[at].view(np.int64))], ["word", "bits"])


def suspected(docs: DataFrame, least: int) -> DataFrame:
    """doc_id, hash and digest of every line that may be in two documents or more."""
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 64 + size // (1 << 26)
    words = max(64, size // (512 * shards))  # 8 bits for a line of 64 bytes

    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, times = np.zeros(_RECENT, np.uint64), np.zeros(_RECENT, np.int8)
        for part in ta.slices(batches):
            hashes, row, *_ = line_keys(part.column("text"), least)
            hashes, n = np.unique(hashes[_unique(hashes, row)], return_counts=True)
            slot = (hashes % np.uint64(_RECENT)).astype(int)
            sent = np.where(known[slot] == hashes, times[slot], 0)
            n = np.minimum(n, 2 - sent)  # two sightings say as much as thousands
            known[slot], times[slot] = hashes, sent + n
            hashes = np.repeat(hashes, n)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(((hashes >> np.uint64(32)) % np.uint64(words * shards) // np.uint64(words)).view(np.int64))], ["hash", "shard"])

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _seen_again(batches, words, shards)

    sightings = texts.select("text").mapInArrow(offer, "hash long, shard long")
    again = stored(sightings.repartition("shard").select("hash").mapInArrow(both, "word long, bits long"))
    fold, repeats = 1, again.count()
    while words * shards // fold > min(LARGEST_WORDS, 2 * repeats + 1):
        fold *= 2  # neighbouring words are laid over each other until each has about one repeated line
    table = np.zeros(words * shards // fold + 1, np.uint64)
    found = again.groupBy(F.floor(F.col("word") / fold).alias("word")).agg(F.bit_or("bits").alias("bits")).toPandas()
    table[found["word"].to_numpy(int)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def suspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slices(batches):
            hashes, row, _, begin, end = line_keys(part.column("text"), least)
            bits = _bits(hashes)
            hit = np.flatnonzero(shared.value[((hashes >> np.uint64(32)) % np.uint64(words * shards) // np.uint64(fold)).astype(int)] & bits == bits)
            hit = hit[_unique(hashes[hit], row[hit])]
            data = ta.LOWER[ta.text_bytes(part.column("text"))[0]].tobytes()
            digests = [hashlib.blake2b(data[i:j], digest_size=16).digest() for i, j in zip(begin[hit].tolist(), end[hit].tolist())]
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(row[hit])), pa.array(hashes[hit].view(np.int64)), pa.array(digests, pa.binary())], ["doc_id", "hash", "digest"])

    return texts.mapInArrow(suspect, schema_of(texts, ["doc_id"], "hash long, digest binary"))


def repeated_lines(docs: DataFrame, documents: int = 3, least: int = 20) -> DataFrame:
    """doc_id and `hashes` of the lines to drop from it: those of at least `least` code points that at
    least `documents` documents have, except in the last of these (largest doc_id).

    Lines are equal if they are so without white space at both ends and with A-Z in lower case."""
    places = stored(suspected(docs, least).dropDuplicates(["doc_id", "digest"]))
    lines = stored(places.groupBy("digest").agg(F.count("*").alias("n"), F.max("doc_id").alias("last")).where(F.col("n") >= documents))
    share = places.count() / COMMON
    common = lines.where(F.col("n") > share).select("digest", "last")  # at most COMMON rows
    rare = lines.where(F.col("n") <= share).select("digest", "last")
    by_common = places.join(F.broadcast(common), "digest")
    by_rare = places.join(F.broadcast(common.select("digest")), "digest", "left_anti").join(rare, "digest")
    return by_common.unionByName(by_rare).where("doc_id != last").groupBy("doc_id").agg(F.collect_list("hash").alias("hashes"))


def cut_documents(docs: DataFrame, documents: int = 3, least: int = 20) -> DataFrame:
    """For each row of `docs`: `document`, a struct of all its columns with the lines of `repeated_lines`
    cut from `text`, n_lines before that, and n_dropped.

    A null or empty text has one empty line and stays as it is. Rows with the same doc_id are one
    document. Rows without a doc_id are none: their lines stay and don't count."""
    @F.pandas_udf("text string, dropped long")
    def cut(texts: pd.Series, all_hashes: pd.Series) -> pd.DataFrame:
        hashes, row, line, *_ = line_keys(pa.array(texts, pa.string()), least)
        bounds, kept, dropped = np.searchsorted(row, np.arange(len(texts) + 1)), [], []
        for i, (text, drop) in enumerate(zip(texts, all_hashes)):
            gone = set()
            if text is not None:
                mine = slice(*bounds[i : i + 2])
                gone = set(line[mine][np.isin(hashes[mine].view(np.int64), drop)].tolist())
                text = "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone)
            kept.append(text)
            dropped.append(len(gone))
        return pd.DataFrame({"text": kept, "dropped": dropped})

    packed = docs.select(F.struct(*docs.columns).alias("document"), F.col("doc_id").alias("id"))
    joined = packed.join(repeated_lines(docs, documents, least).withColumnRenamed("doc_id", "id"), "id", "left")
    text = F.col("document.text")
    new = joined.withColumn("new", cut(F.when(F.col("hashes").isNotNull(), text), "hashes"))
    lines = F.coalesce(F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1, F.lit(1))
    return new.select(F.col("document").withField("text", F.coalesce("new.text", text)).alias("document"), lines.cast("long").alias("n_lines"), F.col("new.dropped").alias("n_dropped"))


def without_repeated_lines(docs: DataFrame, documents: int = 3, least: int = 20) -> DataFrame:
    """The rows of `docs`, all columns, without the lines of `repeated_lines`."""
    return cut_documents(docs, documents, least).select("document.*")
