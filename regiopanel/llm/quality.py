"""Quality scores from histogram gradient-boosted trees over document statistics.

Statistics are taken once from every whole text. The trees are fitted on a bounded sample
of labelled rows and flattened into arrays, so a batch of documents walks down a tree with
a few numpy lookups per level.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiopanel.llm import textarrays as ta
from regiopanel.llm.labelled import held_out, label_sample
from regiopanel.llm.scratch import schema_of, stored

STATISTICS = ("words", "word_length", "distinct_words", "repeated_triples", "lines", "line_words", "repeated_lines",
              "upper", "digits", "symbols", "punctuation", "stops", "non_ascii", "top_word", "word_length_spread")

TRAINING_ROWS = 20_000

_UPPER, _DIGIT = ta._byte_set((0x41, 0x5A)), ta._byte_set((0x30, 0x39))
_SYMBOL, _PUNCTUATION, _STOP = np.zeros(256, bool), np.zeros(256, bool), np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>{}[]\\^~_=+@")] = True
_PUNCTUATION[list(b".,;:!?'\"()-")] = True
_STOP[list(b".!?")] = True
_HIGH = ta._byte_set((0x80, 0xFF))


def _repeated(keys: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Per row, how many keys equal an earlier one of the same row."""
    order = np.lexsort((keys, rows))
    same = (keys[order][1:] == keys[order][:-1]) & (rows[order][1:] == rows[order][:-1])
    return np.bincount(rows[order][1:][same], minlength=n)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS per text; all zero for a null text or one without words."""
    n = len(texts)
    data, at = ta.text_bytes(texts)
    w = ta.words(data, at, ta.NON_SPACE)
    rows, counts = w.rows(), np.diff(w.first).astype(float)
    lengths = (w.ends - w.begins).astype(float)
    some = np.maximum(counts, 1)
    total = np.maximum(np.diff(at) - 1, 1)

    def share(table: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(table[data])))[at]) / total

    triples, starts = ta.shingles(w, 3)
    breaks = np.flatnonzero(data == 0x0A)
    line = np.searchsorted(breaks, w.begins)  # the line of each word
    line_first = np.flatnonzero(np.diff(line, prepend=-1))
    line_rows = rows[line_first]
    position = np.arange(len(line)) - np.repeat(line_first, np.diff(np.append(line_first, len(line))))
    line_keys = np.add.reduceat(ta.mixed(w.hashes + position.astype(np.uint64)), line_first) if len(line) else np.zeros(0, np.uint64)
    lines = np.bincount(line_rows, minlength=n)
    order = np.lexsort((w.hashes, rows))
    run = np.flatnonzero(np.append(True, (w.hashes[order][1:] != w.hashes[order][:-1]) | (rows[order][1:] != rows[order][:-1]))) if len(rows) else np.zeros(0, int)
    top = np.zeros(n)
    np.maximum.at(top, rows[order][run], np.diff(np.append(run, len(rows))).astype(float))
    mean = np.bincount(rows, lengths, n) / some
    spread = np.sqrt(np.maximum(np.bincount(rows, lengths**2, n) / some - mean**2, 0))
    return np.column_stack([
        np.log1p(counts), mean, np.bincount(rows[order][run], minlength=n) / some,
        _repeated(triples, rows[starts], n) / some, np.log1p(lines), counts / np.maximum(lines, 1),
        _repeated(line_keys, line_rows, n) / np.maximum(lines, 1),
        share(_UPPER), share(_DIGIT), share(_SYMBOL), share(_PUNCTUATION), share(_STOP), share(_HIGH), top / some, spread])


class Trees(NamedTuple):
    """All trees in flat arrays. Node 0 of each tree is its root, and the children of node i
    are 2i + 1 and 2i + 2; a node that was not split sends every row left."""

    feature: np.ndarray  #: (trees, inner nodes)
    threshold: np.ndarray  #: (trees, inner nodes): greater values go right
    value: np.ndarray  #: (trees, leaves)
    base: float


def score(model: Trees, x: np.ndarray) -> np.ndarray:
    """Probability of label 1 for each row of statistics."""
    total, rows = np.full(len(x), model.base), np.arange(len(x))
    inner = model.feature.shape[1]
    for feature, threshold, value in zip(model.feature, model.threshold, model.value):
        node = np.zeros(len(x), np.int64)
        while inner and len(node) and node[0] < inner:  # all rows are on the same level
            node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
        total += value[node - inner]
    return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 3, bins: int = 64, rate: float = 0.1,
        penalty: float = 2.0, least_rows: int = 5) -> Trees:
    """Boosts `trees` trees of `depth` levels on the logistic loss. Statistics are binned at
    their quantiles once; each level then takes one histogram of gradients per statistic.
    With no rows every score is 0.5; with one label it is close to that label."""
    n, p = x.shape
    inner, leaves = 2**depth - 1, 2**depth
    feature, threshold, value = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves))
    share = (y.sum() + 0.5) / (n + 1)
    base = float(np.log(share / (1 - share)))
    if n == 0:
        return Trees(feature, threshold, value, base)
    cuts = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(p)]
    binned = np.column_stack([np.searchsorted(c, x[:, j], "left") for j, c in enumerate(cuts)])
    total = np.full(n, base)
    for t in range(trees):
        chance = 1 / (1 + np.exp(-total))
        gradient, weight, node = y - chance, chance * (1 - chance), np.zeros(n, np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.zeros(width)
            for j in range(p):
                key = (node - first) * bins + binned[:, j]
                g, h, c = (np.bincount(key, v, width * bins).reshape(width, bins).cumsum(1) for v in (gradient, weight, np.ones(n)))
                gain = g**2 / (h + penalty) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + penalty) - g[:, -1:] ** 2 / (h[:, -1:] + penalty)
                gain[(c < least_rows) | (c[:, -1:] - c < least_rows)] = 0
                gain[:, len(cuts[j]):] = 0
                at = gain.argmax(1)
                better = gain[np.arange(width), at] > best + 1e-9
                for k in np.flatnonzero(better):
                    best[k], feature[t, first + k], threshold[t, first + k] = gain[k, at[k]], j, cuts[j][at[k]]
            node = 2 * node + 1 + (x[np.arange(n), feature[t, node]] > threshold[t, node])
        leaf = node - inner
        value[t] = rate * np.bincount(leaf, gradient, leaves) / (np.bincount(leaf, weight, leaves) + penalty)
        total += value[t, leaf]
    return Trees(feature, threshold, value, base)


def with_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns `keep` of `docs` and an array of STATISTICS from the whole `text`."""
    schema = schema_of(docs, keep, "statistics array<double>")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slices(batches):
            x = statistics(part.column("text"))
            values = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(STATISTICS), x.ravel())
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), values], [*keep, "statistics"])

    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(measure, schema)


def train(measured: DataFrame, labels: DataFrame, label: str = "quality", folds: int = 5, fold: int = 0, rows: int = TRAINING_ROWS) -> Trees:
    """Fits on at most `rows` labelled documents outside the held-out fold."""
    sample = label_sample(labels, label, folds, fold, rows)
    known = measured.select("doc_id", "statistics").join(sample, "doc_id").dropDuplicates(["doc_id"]).toPandas().sort_values("doc_id")
    x = np.array(known["statistics"].tolist(), float).reshape(len(known), len(STATISTICS))
    return fit(x, known[label].to_numpy(float))


def scored(measured: DataFrame, model: Trees) -> DataFrame:
    """`measured` with a column `score` in place of its statistics."""

    @F.pandas_udf("double")
    def judge(x: pd.Series) -> pd.Series:
        return pd.Series(score(model, np.array(x.tolist(), float).reshape(len(x), len(STATISTICS))))

    return measured.withColumn("score", judge("statistics")).drop("statistics")


def quality_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, folds: int = 5, fold: int = 0) -> DataFrame:
    """For each row of `docs`: doc_id, held_out, score (higher: good text is likelier) and
    predicted (1 if score >= threshold).

    Null and empty texts are scored like any other, by their all-zero statistics. Repeated rows
    each get a row. A null doc_id counts as held out. Only `doc_id` and `text` are read."""
    measured = stored(with_statistics(docs, ["doc_id"]))
    return (scored(measured, train(measured, labels, folds=folds, fold=fold))
            .select("doc_id", held_out(F.col("doc_id"), folds, fold).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of `docs`, all columns, whose text scores at least `threshold`."""
    known = label_sample(labels, "quality", 1, -1, TRAINING_ROWS).select("doc_id")
    model = train(with_statistics(docs.join(F.broadcast(known), "doc_id", "left_semi"), ["doc_id"]), labels, folds=1, fold=-1)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slices(batches):
            yield part.filter(pa.array(score(model, statistics(part.column("text"))) >= threshold))

    return docs.mapInArrow(keep, docs.schema)
