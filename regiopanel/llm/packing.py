"""Packs tokenised documents into fixed windows next to their lexical neighbours.

Documents longer than a window fill whole windows of their own. What remains of each document
is packed by retrieval: the remainders are sorted by their most telling token and dealt into
shards, each shard holds a BM25 inverted index, and every seed's window is filled with its best
unused neighbours. The last neighbour is cut to fit and its rest seeds the next window, so only
the last window of a partition can have room left.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiopanel.llm.scratch import schema_of, stored

#: How the byte-level vocabulary splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: Runs of white space that are too long for the encoder to split by PATTERN.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0  -     　]{100000,}")
_PIECE = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
K1, B = 1.2, 0.75


def vocabulary(folder: str | None = None) -> bytes:
    """The rank file of the 50,257-entry byte-level vocabulary in `folder`, by default the one
    that the environment variable TOKENIZER_DIR names. It has a fixed size of under 1 MB."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def encoder(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})


def token_ids(encoding: tiktoken.Encoding, text: str | None, end: int = 0) -> np.ndarray:
    """The ids of a whole text and then `end`. The end-of-text string is that special token."""
    text, before = text or "", []
    while len(text) > 100_000 and (run := LONG_SPACE.search(text)):
        stop = run.end() - (run.end() < len(text))  # the last character belongs to what follows
        before += token_ids(encoding, text[: run.start()], end)[:-1].tolist() + encoding._encode_single_piece(text[run.start() : stop])
        text = text[stop:]
    ids = encoding.encode(text, allowed_special="all") if END_OF_TEXT in text else encoding.encode_ordinary(text)
    return np.array([*before, *ids, end], "<u4")


def _crc(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<u4").tobytes())


def tokenised(docs: DataFrame, ranks: bytes, window: int) -> DataFrame:
    """One row per full window of each document, and one for its rest, which carries its ids."""
    kept = docs.sparkSession.sparkContext.broadcast(ranks)
    schema = schema_of(docs, ["doc_id"], f"{_PIECE}, ids binary")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, full = encoder(kept.value), TaskContext.get().partitionId() << 33
        for batch in batches:
            row, columns = [], [[] for _ in range(7)]
            for i, text in enumerate(batch.column("text")):
                ids = token_ids(encoding, text.as_py())
                for start in range(0, len(ids), window):
                    part = ids[start : start + window]
                    whole = len(part) == window
                    row.append(i)
                    for column, value in zip(columns, (start, len(part), _crc(part) if whole else None, len(ids), full if whole else None, 0 if whole else None, None if whole else part.tobytes())):
                        column.append(value)
                    full += 2 * whole  # windows filled here have even ids, packed ones odd ids
            if row:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row)), *(pa.array(c, pa.int64()) for c in columns[:6]), pa.array(columns[6], pa.binary())], schema.names)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def rarity(rests: DataFrame, size: int) -> np.ndarray:
    """BM25's inverse document frequency of every token over all rests; 0 for those that more
    than half of them have. At most `size` counts reach the driver, one per vocabulary entry."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, np.int64)
        for batch in batches:
            for ids in batch.column("ids"):
                total[np.unique(np.frombuffer(ids.as_py(), "<u4"))] += 1
                total[size] += 1
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["token", "n"])

    counts = rests.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    df = np.zeros(size + 1)
    df[counts["token"]] = counts["n"]
    return np.maximum(np.log((df[size] - df[:size] + 0.5) / (df[:size] + 0.5)), 0)


class Shard:
    """A BM25 inverted index over the token ids of some rests."""

    def __init__(self, ids: list[np.ndarray], idf: np.ndarray):
        terms = [np.unique(x, return_counts=True) for x in ids]
        lengths = np.array([len(x) for x in ids], float)
        doc = np.repeat(np.arange(len(ids)), [len(t) for t, _ in terms])
        term = np.concatenate([t for t, _ in terms])
        tf = np.concatenate([n for _, n in terms]).astype(float)
        told = idf[term] > 0
        doc, term, tf = doc[told], term[told], tf[told]
        order = np.argsort(term, kind="stable")
        self.doc, term, tf = doc[order], term[order], tf[order]
        self.weight = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * lengths[self.doc] / lengths.mean()))
        self.terms, first = np.unique(term, return_index=True)
        self.edges = np.append(first, len(term))
        self.size = len(ids)

    def scores(self, query: np.ndarray) -> np.ndarray:
        wanted = np.isin(self.terms, query, kind="sort") if len(self.terms) else np.zeros(0, bool)
        begin, end = self.edges[:-1][wanted], self.edges[1:][wanted]
        size = end - begin
        at = np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)
        return np.bincount(self.doc[at], self.weight[at], self.size)


def fill(rests: Iterator[tuple], idf: np.ndarray, window: int, shard_size: int, sequence: int) -> Iterator[tuple]:
    """Packs (key, start, ids, doc_tokens) rows, shard by shard. Yields the pieces: key, start,
    length, crc, doc_tokens, sequence and offset."""
    used, query = 0, None  # tokens in the open window, ids of its seed
    while block := [row for _, row in zip(range(shard_size), rests)]:
        shard, unused = Shard([row[2] for row in block], idf), np.ones(len(block), bool)
        cut = None  # a rest that did not fit whole, and how far it is used
        left = len(block)
        while left or cut:
            if used == 0:
                seed, begin = cut or (int(unused.argmax()), 0)
                queue, query = iter([(seed, begin)]), block[seed][2]
                left -= cut is None
                unused[seed], cut = False, None
            else:
                ranked = np.flatnonzero(unused)
                ranked = ranked[np.argsort(-shard.scores(query)[ranked], kind="stable")]
                queue = ((int(i), 0) for i in ranked)
            for i, begin in queue:
                if unused[i]:
                    unused[i] = False
                    left -= 1
                key, start, ids, doc_tokens = block[i]
                part = ids[begin : begin + window - used]
                yield key, start + begin, len(part), _crc(part), doc_tokens, sequence, used
                used += len(part)
                if used == window:
                    used, sequence = 0, sequence + 2
                    cut = (i, begin + len(part)) if begin + len(part) < len(ids) else None
                    break


def packed(docs: DataFrame, ranks: bytes, window: int = 1024, shard_size: int = 2048) -> DataFrame:
    """Packs every row of `docs` into sequences of at most `window` tokens: one row per piece
    with doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset.

    Each document is its tokens and a closing id 0, so a null or empty text is one token. Pieces
    of a document lie in order of `start` and cover it once. Repeated rows are packed each; a null
    doc_id stays null."""
    size = len(ranks.splitlines()) + 1
    pieces = stored(tokenised(docs, ranks, window))
    rests = pieces.where("ids is not null")
    idf = docs.sparkSession.sparkContext.broadcast(rarity(rests, size))
    schema = pieces.drop("ids").schema

    def telling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = []
            for ids in batch.column("ids"):
                terms, tf = np.unique(np.frombuffer(ids.as_py(), "<u4"), return_counts=True)
                signs.append(int(terms[(idf.value[terms] * tf / (tf + K1)).argmax()]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(signs, pa.int64())], signed.names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((key, start, np.frombuffer(ids, "<u4"), n) for batch in batches
                for key, start, ids, n in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "start", "ids", "doc_tokens"))))
        done = fill(rows, idf.value, window, shard_size, (TaskContext.get().partitionId() << 33) + 1)
        while part := [row for _, row in zip(range(10_000), done)]:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*part), kinds)], schema.names)

    kinds = [pa.int64() if f.dataType.simpleString() == "bigint" else None for f in schema]
    signed = schema_of(rests, ["doc_id", "start", "doc_tokens", "ids"], "sign long")
    dealt = (rests.select("doc_id", "start", "doc_tokens", "ids").mapInArrow(telling, signed)
             .repartitionByRange("sign", F.xxhash64("doc_id", "ids")).sortWithinPartitions("sign", "doc_id", "start", "ids"))
    return pieces.where("ids is null").drop("ids").unionByName(stored(dealt.mapInArrow(pack, schema)))
