"""Toxicity by multiple-instance learning: sentences are scored, documents are labelled.

A document is toxic if at least one of its sentences is, so its probability is the noisy-or
1 - prod(1 - p_s) of its sentences' probabilities. Each p_s is logistic in the telling words of
the sentence, and 0 without any. Training sees document labels alone, yet the fitted model points at the offending
sentences.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiopanel.llm import textarrays as ta
from regiopanel.llm.labelled import held_out, label_sample
from regiopanel.llm.scratch import schema_of, stored

_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?\n")] = True


class Lexicon(NamedTuple):
    hashes: np.ndarray  #: sorted hashes of the telling words
    weights: np.ndarray
    bias: float  #: of a document's sentences with telling words, shared out among them
    prior: float  #: chance that a document is labelled toxic whatever it says


def sentences(texts: pa.Array) -> tuple[ta.Words, np.ndarray, np.ndarray]:
    """Words, the sentence of each word (numbered over all texts), and the text of each sentence.
    Sentences end at `.`, `!`, `?` and line ends; those without words don't count."""
    data, at = ta.text_bytes(texts)
    w = ta.words(data, at, ta.ALPHANUMERIC)
    gap = np.searchsorted(np.flatnonzero(_ENDS[data]), w.begins)
    new = np.diff(gap, prepend=-1) > 0
    return w, np.cumsum(new) - 1, w.rows()[new]


def _telling_words(hashes: np.ndarray, w: ta.Words) -> tuple[np.ndarray, np.ndarray]:
    """Which words of the texts are among the sorted `hashes`, and where in there."""
    if not len(hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(hashes, w.hashes), len(hashes) - 1)
    found = np.flatnonzero(hashes[at] == w.hashes)
    return found, at[found]


def sentence_logits(model: Lexicon, w: ta.Words, sentence: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Of each sentence; minus infinity where it has no telling word.

    The bias is shared among a document's sentences with telling words: otherwise their small
    chances would add up, and every text would become toxic once it is long enough."""
    found, at = _telling_words(model.hashes, w)
    spoken = np.bincount(sentence[found], minlength=len(doc)) > 0
    share = np.log(np.maximum(np.bincount(doc[spoken], minlength=1 + doc.max(initial=0)), 1))
    logits = model.bias - share[doc] + np.bincount(sentence[found], model.weights[at], len(doc))
    return np.where(spoken, logits, -np.inf)


def _noisy_or(logits: np.ndarray, doc: np.ndarray, n: int, times: np.ndarray | float = 1.0) -> np.ndarray:
    """-log of the chance that no sentence of each document is toxic."""
    return np.bincount(doc, times * np.logaddexp(0, logits), n)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word of each text once, with the text's label."""
    for part in ta.slices(batches):
        w = ta.words(*ta.text_bytes(part.column("text")), ta.ALPHANUMERIC)
        rows = w.rows()
        order = np.lexsort((w.hashes, rows))
        word, row = w.hashes[order], rows[order]
        new = np.ones(len(word), bool)
        new[1:] = (word[1:] != word[:-1]) | (row[1:] != row[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(word[new].view(np.int64)), part.column("label").take(pa.array(row[new]))], ["word", "label"])


def telling_words(known: DataFrame, docs: int, toxic: int) -> np.ndarray:
    """Sorted hashes of the words that occur in toxic documents more often than chance explains, by
    a likelihood-ratio test whose threshold rises with the number of words tested."""
    seen = stored(known.select("text", "label").mapInArrow(_word_counts, "word long, label int")
                  .groupBy("word").agg(F.count("*").alias("docs"), F.sum("label").alias("toxic")))

    def part(count: Column, expected: Column) -> Column:
        return F.when(count > 0, count * F.log(count / expected)).otherwise(0.0)

    expected = F.col("docs") * (toxic / max(docs, 1))
    ratio = 2 * (part(F.col("toxic"), expected) + part(F.col("docs") - F.col("toxic"), F.col("docs") - expected))
    found = seen.where((F.col("toxic") > expected) & (ratio > 2 * float(np.log(max(seen.count(), 2))))).select("word").toArrow()
    return np.sort(found["word"].to_numpy().view(np.uint64))


def _bags(known: DataFrame, vocabulary: np.ndarray) -> pa.Table:
    """The telling words of each document's sentences, as indexes into `vocabulary`. Sentences of
    a document with the same ones make one row that counts them."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slices(batches):
            w, sentence, doc = sentences(part.column("text"))
            found, at = _telling_words(vocabulary, w)
            of, begins, sizes = np.unique(sentence[found], return_index=True, return_counts=True)
            content = np.add.reduceat(ta.mixed(w.hashes[found]), begins) if len(begins) else np.zeros(0, np.uint64)
            _, first, times = np.unique(np.rec.fromarrays([doc[of], content]), return_index=True, return_counts=True)
            words = pa.array(at[ta.ragged(begins[first], sizes[first])].astype(np.int32))
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(doc[of[first]])), pa.array(content[first].view(np.int64)),
                                              pa.array(times.astype(np.int64)), ta.lists(words, sizes[first])], ["doc_id", "content", "times", "words"])

    schema = schema_of(known, ["doc_id"], "content long, times long, words array<int>")
    return known.select("doc_id", "text").mapInArrow(gather, schema).toArrow().sort_by([("doc_id", "ascending"), ("content", "ascending")])


def fit(vocabulary: np.ndarray, bags: pa.Table, labels: pa.Table, steps: int = 300, rate: float = 0.1, penalty: float = 0.02) -> Lexicon:
    """Fits word weights by Adam on the log-likelihood of the documents' labels. Without telling
    words every score is near 0."""
    if not len(vocabulary):
        return Lexicon(np.zeros(0, np.uint64), np.zeros(0), -12.0, 0.0)
    label, n = labels["label"].to_numpy().astype(float), len(labels)
    doc = np.searchsorted(labels["doc_id"].to_numpy(), bags["doc_id"].to_numpy())
    times = bags["times"].to_numpy().astype(float)
    words = bags["words"].combine_chunks()
    at, bag = words.flatten().to_numpy(), np.repeat(np.arange(len(doc)), words.value_lengths().to_numpy())
    share = np.log(np.maximum(np.bincount(doc, times, n), 1))[doc]
    theta = np.append(np.zeros(len(vocabulary)), [-2.0, -4.0])  # weights, bias, logit of the prior
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        logits = theta[-2] - share + np.bincount(bag, theta[at], len(doc))
        prior = 1 / (1 + np.exp(-theta[-1]))
        clear = np.maximum(_noisy_or(logits, doc, n, times) - np.log1p(-prior), 1e-9)  # -log P(not toxic)
        pull = np.where(label > 0, -1 / np.expm1(np.minimum(clear, 500)), 1.0)  # d loss / d clear
        slope = times * pull[doc] / (1 + np.exp(-np.maximum(logits, -500)))
        gradient = np.append(np.bincount(at, slope[bag], len(vocabulary)), [slope.sum(), (pull * prior).sum()])
        gradient[:-2] += penalty * theta[:-2]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        theta -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return Lexicon(vocabulary, theta[:-2], float(theta[-2]), float(1 / (1 + np.exp(-theta[-1]))))


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", folds: int = 3, fold: int = 1, rows: int = 12_000) -> Lexicon:
    """Fits on the whole texts of at most `rows` labelled documents outside the held-out fold. The
    texts stay on the executors; telling words and the sentences that have some are collected."""
    sample = label_sample(labels, label, folds, fold, rows).withColumnRenamed(label, "label")
    known = stored(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text", "label"))
    marks = known.select("doc_id", "label").toArrow().sort_by("doc_id")
    vocabulary = telling_words(known, len(marks), int(marks["label"].to_numpy().sum()))
    return fit(vocabulary, _bags(known, vocabulary), marks)


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, folds: int = 3, fold: int = 1) -> DataFrame:
    """For each row of `docs`: doc_id, held_out, score, predicted (1 if score >= threshold), and the
    offending sentence: where it begins and ends in the UTF-8 text, and its own score.

    A null text, or one without words, has no sentence: its score is the share of documents that
    are labelled toxic for no visible reason. Repeated rows each get a row; a null doc_id counts
    as held out."""
    model = train(docs, labels, folds=folds, fold=fold)
    schema = schema_of(docs, ["doc_id"], "score double, sentence_begin long, sentence_end long, sentence_score double")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slices(batches):
            texts = part.column("text")
            w, sentence, doc = sentences(texts)
            logits = sentence_logits(model, w, sentence, doc)
            total = 1 - (1 - model.prior) * np.exp(-_noisy_or(logits, doc, len(texts)))
            order = np.lexsort((-np.arange(len(doc)), logits, doc))  # the worst sentence last, the earliest of equals
            worst = order[np.flatnonzero(np.diff(doc[order], append=-1))] if len(doc) else order
            offsets = ta.text_bytes(texts)[1]
            edges = np.searchsorted(sentence, np.arange(len(doc) + 1))
            begin, end, own, none = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64), np.zeros(len(texts)), np.ones(len(texts), bool)
            rows = doc[worst]
            begin[rows], end[rows] = w.begins[edges[worst]] - offsets[rows], w.ends[edges[worst + 1] - 1] - offsets[rows]
            own[rows], none[rows] = np.exp(-np.logaddexp(0, -logits[worst])), False
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(total), *(pa.array(x, mask=none) for x in (begin, end, own))], schema.names)

    return (docs.select("doc_id", "text").mapInArrow(judge, schema)
            .select("doc_id", held_out(F.col("doc_id"), folds, fold).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted"), "sentence_begin", "sentence_end", "sentence_score"))
