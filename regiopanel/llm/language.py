"""Language identification for code-switched text by a linear-chain conditional random field.

Every word of a sentence gets a language. Its emission scores come from affixes and inner
letter n-grams (hashed into one weight table) and from a lexicon of words typical of each
language; learned transitions make neighbours agree. Forward-backward gives each word's
probabilities, and a document's language is the one with the largest share of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiopanel.llm import textarrays as ta
from regiopanel.llm.labelled import held_out
from regiopanel.llm.scratch import schema_of

_ORDERS, _BITS = (2, 3, 4), 15
_ENDS = np.zeros(256, bool)
_ENDS[list(b".!?\n")] = True


class Tagger(NamedTuple):
    languages: list[str]
    grams: np.ndarray  #: (languages, table entries)
    lexicon: np.ndarray  #: sorted word hashes
    members: np.ndarray  #: (languages, lexicon words): whether the word is typical of it, 0 or 1
    lexical: np.ndarray  #: (labels, languages): weight for each label of being typical of a language
    transitions: np.ndarray  #: (languages, languages): log weights, from row to column


def _gram_table(data: np.ndarray, w: ta.Words, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the words `at`: hashed letter n-grams, the word's ends marked, and whose each is."""
    length = w.ends[at] - w.begins[at] + 2
    stop = np.cumsum(length)
    start = stop - length
    letters = np.full(int(length.sum()), 0x20, np.uint32)
    inner = np.ones(len(letters), bool)
    inner[start], inner[stop - 1] = False, False
    source = np.arange(len(letters)) + np.repeat(w.begins[at] - 1 - start, length)
    letters[inner] = ta.LOWER[data[source[inner]]]
    owner = np.repeat(np.arange(len(at)), length)
    found, whose = [], []
    for order, size in enumerate(_ORDERS):
        if len(letters) < size:
            continue
        code = np.zeros(len(letters) - size + 1, np.uint32)
        for j in range(size):
            code = (code << np.uint32(8)) | letters[j : len(letters) - size + 1 + j]
        whole = owner[: len(code)] == owner[size - 1 :]
        found.append((((code[whole] * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BITS)).astype(np.int64)) + (order << _BITS))
        whose.append(owner[: len(code)][whole])
    return (np.concatenate(found), np.concatenate(whose)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64))


def _sums(values: np.ndarray, whose: np.ndarray, n: int) -> np.ndarray:
    """For each label, the sum of the values of each owner."""
    return np.stack([np.bincount(whose, v, n) for v in values])


def marginals(logits: np.ndarray, first: np.ndarray, transitions: np.ndarray, pairs: np.ndarray | None = None) -> np.ndarray:
    """Forward-backward over many chains at once, `first` bounding each one's columns in `logits`
    (labels by words): the probability of each label for each word. Expected transitions are
    added to `pairs`."""
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    length, begin = length[order], first[:-1][order]
    longest = int(length[0]) if len(length) else 0
    active = np.searchsorted(-length, -np.arange(longest + 1), "left")  # chains longer than t
    edge = np.append(0, np.cumsum(active))
    # the t-th words of all chains side by side, so that each step works on neighbouring memory
    step = np.repeat(np.arange(longest + 1), active)
    at = begin[np.arange(edge[-1]) - edge[step]] + step
    emit, move = logits[:, at], np.exp(transitions)
    emit = np.exp(emit - emit.max(0))
    forward = np.empty_like(emit)
    for t in range(longest):
        part = slice(edge[t], edge[t + 1])
        now = emit[:, part] if t == 0 else (move.T @ now[:, : active[t]]) * emit[:, part]
        now = now / now.sum(0)
        forward[:, part] = now
    later = np.zeros((len(emit), 0))
    for t in range(longest - 1, -1, -1):
        back, k = np.ones((len(emit), active[t])), active[t + 1]
        if k:
            ahead = emit[:, edge[t + 1] : edge[t + 1] + k] * later
            back[:, :k] = move @ ahead
            if pairs is not None:
                here = forward[:, edge[t] : edge[t] + k]
                pairs += (here / (here * back[:, :k]).sum(0)) @ ahead.T * move
            back[:, :k] /= back[:, :k].sum(0)
        later = back
        forward[:, edge[t] : edge[t + 1]] *= back
    result = np.empty_like(forward)
    result[:, at] = forward / forward.sum(0)
    return result


def fit(texts: pa.Array, labels: list[str], steps: int = 40, rate: float = 0.2, penalty: float = 1e-4) -> Tagger:
    """Fits the weights by Adam on label sequences. Each chain is a passage followed by the next
    one of the sample, mostly in another language, so that switches are learned too."""
    languages = sorted(set(labels))
    size = len(languages)
    data, at = ta.text_bytes(texts)
    w = ta.words(data, at, ta.LETTERS)
    gold = np.searchsorted(languages, np.array(labels, object)).astype(np.int64)[w.rows()] if size else np.zeros(0, np.int64)
    first = np.unique(np.append(w.first[:-1:2], w.first[-1]))
    words, example, word = np.unique(w.hashes, return_index=True, return_inverse=True)
    grams, whose = _gram_table(data, w, example)
    counts = _sums(np.eye(size)[:, gold], word, len(words)) if size else np.zeros((0, len(words)))
    members = ((counts >= 5) & (counts >= 0.8 * counts.sum(0))).astype(float)
    shapes = [(size, len(_ORDERS) << _BITS), (size, size), (size, size)]
    edges = np.cumsum([0, *(a * b for a, b in shapes)])
    theta, one, two = (np.zeros(edges[-1]) for _ in range(3))
    seen = np.zeros((size, size))
    inside = np.setdiff1d(np.arange(1, len(gold)), first)
    np.add.at(seen, (gold[inside - 1], gold[inside]), 1)
    for step in range(1, steps * bool(len(gold)) + 1):
        table, lexical, transitions = (theta[a:b].reshape(s) for a, b, s in zip(edges, edges[1:], shapes))
        emission = _sums(table[:, grams], whose, len(words)) + lexical @ members
        pairs = np.zeros((size, size))
        error = marginals(emission[:, word], first, transitions, pairs)
        error[gold, np.arange(len(gold))] -= 1
        of_word = _sums(error, word, len(words))
        slope = np.concatenate([_sums(of_word[:, whose], grams, shapes[0][1]).ravel(), (of_word @ members.T).ravel(), (pairs - seen).ravel()]) / len(gold) + penalty * theta
        one, two = 0.9 * one + 0.1 * slope, 0.99 * two + 0.01 * slope**2
        theta -= rate * (one / (1 - 0.9**step)) / (np.sqrt(two / (1 - 0.99**step)) + 1e-8)
    table, lexical, transitions = (theta[a:b].reshape(s) for a, b, s in zip(edges, edges[1:], shapes))
    typical = members.any(0)
    return Tagger(languages, table, words[typical], members[:, typical], lexical, transitions)


def tag(model: Tagger, texts: pa.Array) -> tuple[ta.Words, np.ndarray]:
    """The words of all texts and each one's language probabilities; chains are sentences."""
    data, at = ta.text_bytes(texts)
    w = ta.words(data, at, ta.LETTERS)
    words, example, word = np.unique(w.hashes, return_index=True, return_inverse=True)
    grams, whose = _gram_table(data, w, example)
    emission = _sums(model.grams[:, grams], whose, len(words))
    if len(model.lexicon):
        k = np.minimum(np.searchsorted(model.lexicon, words), len(model.lexicon) - 1)
        emission += model.lexical @ (model.members[:, k] * (model.lexicon[k] == words))
    gap = np.searchsorted(np.flatnonzero(_ENDS[data]), w.begins)
    first = np.append(np.flatnonzero(np.diff(gap, prepend=-1)), len(gap))
    return w, marginals(emission[:, word], first, model.transitions)


def train(docs: DataFrame, folds: int = 4, fold: int = 2, passages: int = 400, characters: int = 500) -> Tagger:
    """Fits on `passages` documents per language outside the held-out fold, taking from each a
    passage of `characters` that begins anywhere in its text.

    Those with the smallest hashes are taken. Of a language with many documents, only the share of
    hashes that holds some four times as many as needed is ranked, so no task gets them all."""
    order = F.xxhash64("doc_id")
    known = docs.select("doc_id", "lang", "text").where(F.col("lang").isNotNull() & (F.length("text") > 0) & ~held_out(F.col("doc_id"), folds, fold))
    # One row a language, and the model has weights for each pair of them: small enough to broadcast.
    sizes = known.groupBy("lang").agg((4.0 * passages / F.count("*")).alias("share"))
    known = known.join(F.broadcast(sizes), "lang").where(order / 2.0**64 + 0.5 <= F.col("share"))
    begin = F.pmod(order, F.greatest(F.length("text") - characters, F.lit(1))).cast("int") + 1
    cut = known.select("lang", "doc_id", order.alias("order"), F.substring("text", begin, F.lit(characters)).alias("passage"))
    ranked = cut.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("order", "doc_id", "passage")))
    sample = ranked.where(F.col("rank") <= passages).toArrow().sort_by([("order", "ascending"), ("doc_id", "ascending"), ("lang", "ascending")])
    return fit(sample["passage"], sample["lang"].to_pylist())


def document_languages(docs: DataFrame, folds: int = 4, fold: int = 2) -> DataFrame:
    """For each row of `docs`: doc_id, held_out, lang_pred, score (the language's share of the
    text) and shares (language to share, for code-switched texts).

    A null text, or one without a letter, is `und` with score 0; so is every text if no language
    was given to learn from. Repeated rows each get a row; a null doc_id counts as held out."""
    model = train(docs, folds, fold)
    schema = schema_of(docs, ["doc_id"], "lang_pred string, score double, shares map<string,double>")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slices(batches):
            texts, n = part.column("text"), part.num_rows
            languages, scores, shares = ["und"] * n, np.zeros(n), [[] for _ in range(n)]
            if model.languages:
                w, chance = tag(model, texts)
                counts = np.diff(w.first)
                share = (_sums(chance, w.rows(), n) / np.maximum(counts, 1)).T
                ascii_words = np.diff(np.concatenate(([0], np.cumsum(_ascii_letter(texts, w))))[w.first]) > 0
                for i in np.flatnonzero(counts):
                    if ascii_words[i] or any(map(str.isalpha, texts[i].as_py())):
                        best = int(share[i].argmax())
                        languages[i], scores[i] = model.languages[best], min(1.0, share[i, best])
                        shares[i] = list(zip(model.languages, share[i].tolist()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(languages, pa.string()), pa.array(scores), pa.array(shares, pa.map_(pa.string(), pa.float64()))], schema.names)

    return docs.select("doc_id", "text").mapInArrow(judge, schema).select("doc_id", held_out(F.col("doc_id"), folds, fold).alias("held_out"), "lang_pred", "score", "shares")


def _ascii_letter(texts: pa.Array, w: ta.Words) -> np.ndarray:
    """Whether each word begins with an ASCII letter, which settles that its text has one."""
    return ta.text_bytes(texts)[0][w.begins] < 0x80
