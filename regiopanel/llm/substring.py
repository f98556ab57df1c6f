"""Near-duplicate passages inside otherwise different documents, by compact windows.

Hash the five-word shingles of a text. Every stretch of it is named by its smallest hash, and all
stretches with the same smallest element form one compact window (left, centre, right): the node of
that element in the Cartesian tree over the hashes. Only nodes at least as wide as a passage matter,
about two for every passage length of text, so several hash functions stay affordable.

Windows of different documents with the same smallest hash may share a passage, or just a phrase. They
are joined as intervals: within each text, windows of several hash functions are overlapped by position.

* Where all hash functions agree with another text, every stretch as long as a passage is named by its
  whole content. The first document with that name has the same passage, so nothing has to be read again.
* Where two of them agree, the text is compared shingle by shingle with the first
  document that has both hashes and with the one before it, unless an exact repeat covers the place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiopanel.llm import bloom
from regiopanel.llm import textarrays as ta
from regiopanel.llm.scratch import schema_of, stored

WORDS = 5
#: An edited word changes five shingles, so a gap of this many may lie inside a passage.
GAP = 2 * WORDS + 2
#: Compressed texts that are compared at once.
PAIR_BYTES = 1 << 17
#: One edit in 46 shingles, the most at a similarity of 0.8, leaves 20 in a row: a whole block of this size.
BLOCK = 10


def _shingles(texts: pa.Array) -> tuple[ta.Words, np.ndarray, np.ndarray]:
    """Words, shingle hashes, and where the shingles of each text begin. The i-th shingle of a text
    begins at its i-th word."""
    data, at = ta.text_bytes(texts)
    w = ta.words(data, at, ta.NON_SPACE)
    hashes, starts = ta.shingles(w, WORDS)
    return w, hashes, np.searchsorted(starts, w.first)


def compact_windows(values: np.ndarray, first: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Left, centre and right (exclusive) of all compact windows of at least `least` elements in the
    stretches bounded by `first`. All windows of one depth of the trees are split at once. Equal
    values are ranked by scrambled position, so that monotonous texts give shallow trees too."""
    bits = max(int(len(values)).bit_length(), 1)
    mask, odd = np.uint64((1 << bits) - 1), 0x9E3779B1 | 1
    ranked = np.append((values & ~mask) | ((np.arange(len(values), dtype=np.uint64) * np.uint64(odd)) & mask), np.uint64(0))
    back = np.uint64(pow(odd, -1, 1 << bits))
    left, right, found = first[:-1], first[1:], []
    while True:
        wide = right - left >= least
        left, right = left[wide], right[wide]
        if not len(left):
            break
        smallest = np.minimum.reduceat(ranked, np.column_stack([left, right]).ravel())[::2]
        centre = (((smallest & mask) * back) & mask).astype(np.int64)
        found.append((left, centre, right))
        left, right = np.column_stack([left, centre + 1]).ravel(), np.column_stack([centre, right]).ravel()
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3


def _keys(hashes: np.ndarray, first: np.ndarray, least: int, functions: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each hash function: the smallest hash of every compact window, its left, centre and right."""
    for f in range(functions):
        values = ta.mixed(hashes + np.uint64(0x9E3779B97F4A7C15 * (f + 1) & (1 << 64) - 1))
        left, centre, right = compact_windows(values, first, least)
        yield values[centre], left, centre, right


def _centres(window: tuple[np.ndarray, ...], least: int, n: int) -> np.ndarray:
    """For each begin of a stretch of `least` shingles: the place of its smallest hash, if that is one
    of the windows (left, centre, right), else -1."""
    left, centre, right = window
    low, high = np.maximum(left, centre - least + 1), np.minimum(centre, right - least)
    out = np.full(n, -1)
    out[ta.ragged(low, high - low + 1)] = np.repeat(centre, high - low + 1)
    return out


def _contents(hashes: np.ndarray, begins: np.ndarray, least: int) -> np.ndarray:
    """One hash for the whole stretch of `least` shingles at each of `begins`."""
    total = np.zeros(len(begins), np.uint64)
    factor = 1
    for j in range(least):
        total += hashes[begins + j] * np.uint64(factor)
        factor = factor * 0x9E3779B97F4A7C15 & (1 << 64) - 1
    return ta.mixed(total)


def _pairs_of_hashes(hashes: np.ndarray, centres: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Keys and begins of the stretches with the same two smallest hashes, of functions 0 and 1, 2 and 3
    and so on."""
    keys, begins = [], []
    for one, two in zip(centres[::2], centres[1::2]):
        new = np.append(True, (one[1:] != one[:-1]) | (two[1:] != two[:-1]))
        at = np.flatnonzero(new & (one >= 0) & (two >= 0))
        keys.append(ta.mixed(hashes[one[at]] * np.uint64(0x9E3779B97F4A7C15) + ta.mixed(hashes[two[at]]) + np.uint64(len(keys))))
        begins.append(at)
    return np.concatenate(keys), np.concatenate(begins)


def _followers(batches: Iterator[pa.RecordBatch], neighbours: bool, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Rows (key, doc_id, at) in order of their keys: each but the first of its key beside that first,
    and beside the one before it too if `neighbours`. Two rows are kept at a time."""
    kept = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([kept, rows]) if kept else rows
        key, old = rows.column("key").to_numpy(), 2 if kept else 0
        first = np.maximum.accumulate(np.where(np.append(True, key[1:] != key[:-1]), np.arange(len(key)), 0))
        row = np.arange(old, len(key))
        later, lead = row[first[old:] != row], first[old:][first[old:] != row]
        if neighbours:
            more = later[later - 1 != lead]
            later, lead = np.append(later, more), np.append(lead, more - 1)
        one, two = rows.take(pa.array(later)), rows.take(pa.array(lead))
        yield from pa.table([one.column("doc_id"), one.column("at"), two.column("doc_id"), two.column("at")], names=names).to_batches()
        kept = rows.take(pa.array([first[-1], len(key) - 1]))


def _jaccard(one: np.ndarray, two: np.ndarray, kinds: int) -> float:
    """Similarity of two sets of shingles, given as numbers below `kinds`, or as hashes if that is 0."""
    if kinds:
        x, y = np.bincount(one, minlength=kinds) > 0, np.bincount(two, minlength=kinds) > 0
        return np.count_nonzero(x & y) / np.count_nonzero(x | y)
    one, two = np.unique(one), np.unique(two)
    common = len(np.intersect1d(one, two, assume_unique=True))
    return common / (len(one) + len(two) - common)


def _alike(a: np.ndarray, b: np.ndarray, i: np.ndarray, j: np.ndarray, least: int, similarity: float, kinds: int = 0) -> Iterator[tuple[int, int, int, int, float]]:
    """Passages among the common shingles at `i` in a and `j` in b. They are chained while the gaps in
    both texts are those of edited words. A chain that is not similar enough is divided at its
    widest gap."""
    gaps = np.maximum(i[1:] - i[:-1], np.abs(j[1:] - j[:-1]))
    edges = np.concatenate(([0], np.flatnonzero(gaps > GAP) + 1, [len(i)]))
    todo = list(zip(edges[:-1], edges[1:]))
    while todo:
        x, y = todo.pop()
        if y <= x:
            continue
        low, high = i[x], i[y - 1] + 1
        from_b, to_b = j[x:y].min(), j[x:y].max() + 1
        if high - low < least or to_b - from_b < least:
            continue
        alike = _jaccard(a[low:high], b[from_b:to_b], kinds)
        if alike >= similarity:
            yield int(low), int(high), int(from_b), int(to_b), float(alike)
        elif y - x > 1:
            cut = x + 1 + int(np.argmax(gaps[x : y - 1]))
            todo += [(x, cut), (cut, y)]


def _ends(places: np.ndarray, reach: int) -> np.ndarray:
    """The places without those deep inside a phrase said over and over, which all look alike."""
    if not len(places):
        return places
    new = np.append(True, np.diff(places) > GAP)
    first, last = np.flatnonzero(new), np.append(np.flatnonzero(new)[1:], len(places)) - 1
    run = np.cumsum(new) - 1
    return places[(places - places[first][run] <= reach) | (places[last][run] - places <= reach)]


def _least_distinct(values: np.ndarray, size: int) -> int:
    """The smallest number of different values in any `size` consecutive ones."""
    order = np.argsort(values, kind="stable")
    before = np.full(len(values), -1)
    again = values[order[1:]] == values[order[:-1]]
    before[order[1:][again]] = order[:-1][again]
    index = np.arange(len(values))
    # A value counts in the stretches that begin after its last occurrence and reach it.
    since = np.bincount(np.maximum(before, index - size) + 1, minlength=len(values))
    return int((np.cumsum(since) - index)[: len(values) - size + 1].min(initial=size))


def shared_passages(a: np.ndarray, b: np.ndarray, least: int, similarity: float) -> list[tuple[int, int, int, int, float]]:
    """Stretches of at least `least` shingles of `a` and `b` with a Jaccard similarity of at least
    `similarity`: begin and end in a, begin and end in b, similarity.

    Shingles that b has once lie where they are. If b has others more than once, every shift between
    the texts that a stretch's own shingles support is tried: edits leave at least one BLOCK of
    shingles of a passage whole, which lies where its rarest shingle does, and the others lie at their
    occurrence nearest to that shift."""
    order = np.argsort(b, kind="stable")
    ordered = b[order]
    low = np.searchsorted(ordered, a)
    everywhere = np.flatnonzero(ordered[np.minimum(low, len(b) - 1)] == a) if len(b) else np.zeros(0, np.int64)
    edges = np.concatenate(([0], np.flatnonzero(np.diff(everywhere) > GAP) + 1, [len(everywhere)]))
    found: set[tuple[int, int, int, int, float]] = set()
    group, fewest = None, None
    for x, y in zip(edges[:-1], edges[1:]):
        i = everywhere[x:y]
        if not len(i) or i[-1] + 1 - i[0] < least:
            continue
        begin = low[i]
        seen = np.searchsorted(ordered, a[i], "right") - begin
        sure = np.flatnonzero(seen == 1)
        if len(sure) < len(i):
            # Repetitive texts can be tried in many ways. No stretches are alike if all have more to differ in.
            fewest = _least_distinct(b, least) if fewest is None else fewest
            common = len(np.unique(begin))
            if common < similarity * (_least_distinct(a[i[0] : i[-1] + 1], least) + fewest - common):
                continue
        placed, lies = i, np.zeros(len(i), bool)
        if len(sure):
            shift = (order[begin] - i)[sure[np.maximum(np.searchsorted(sure, np.arange(len(i)), "right") - 1, 0)]]
            placed = np.clip(i + shift, 0, len(b) - 1)
            lies = b[placed] == a[i]
            found.update(_alike(a, b, i, placed, least, similarity))
        if len(sure) == len(i):
            continue
        if group is None:
            group = np.append(0, np.cumsum(ordered[1:] != ordered[:-1])) * len(b)
            place = group + order
            different, numbers = np.unique(np.concatenate((a, b)), return_inverse=True)
            few = len(different) < len(numbers) // 4
            texts = (numbers[: len(a)], numbers[len(a) :]) if few else (a, b)
            kinds = len(different) if few else 0
        rarest = np.lexsort((seen, i // BLOCK))
        rarest = rarest[np.unique(i[rarest] // BLOCK, return_index=True)[1]]
        tried = set()
        for k in rarest:
            block = a[i[k] // BLOCK * BLOCK :][:BLOCK]
            places = order[begin[k] : begin[k] + seen[k]] - i[k] % BLOCK
            places = places[(places >= 0) & (places + len(block) <= len(b))]
            places = places[(b[places[:, None] + np.arange(len(block))] == block).all(1)]
            for shift in (_ends(places, least + GAP) - i[k] // BLOCK * BLOCK).tolist():
                if shift in tried or any((p[0] <= i[0] or p[0] + least <= i[k]) and (p[1] > i[-1] or i[k] < p[1] - least) for p in found):
                    continue  # all passages of the least size around this shingle are in a found one
                around = slice(*np.searchsorted(i, (i[k] - least, i[k] + least)))
                if (lies[around] & (np.abs(placed[around] - i[around] - shift) <= GAP)).all():
                    continue  # everything around it lay right at first
                tried.add(shift)
                wanted = np.clip(i + shift, 0, len(b) - 1)
                after = np.searchsorted(place, group[begin] + wanted)
                before, after = order[np.maximum(after - 1, begin)], order[np.minimum(after, begin + seen - 1)]
                j = np.where(np.abs(before - wanted) < np.abs(after - wanted), before, after)
                found.update(_alike(*texts, i, j, least, similarity, kinds))
                near = np.abs(j - i - shift) <= GAP
                if not near.all():
                    found.update(_alike(*texts, i[near], j[near], least, similarity, kinds))
    widest, reach = [], -1
    for p in sorted(found, key=lambda p: (p[0], -p[1], -p[4], p[2])):
        if p[1] > reach:
            widest.append(p)
            reach = p[1]
    return widest


def _promising(one: np.ndarray, first: np.ndarray, two: np.ndarray, other: np.ndarray, least: int) -> np.ndarray:
    """Pairs of texts (shingles `one` bounded by `first`, `two` by `other`) in which some stretch of the
    first text has half of its shingles in the second. All pairs are looked up at once, in a table with
    at least 8 places for each shingle, so a few pairs too many may be among them, but none is missing."""
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    salt = ta.mixed(np.arange(len(first) - 1, dtype=np.uint64))
    shift = np.uint64(64 - max(16, (8 * len(two)).bit_length()))
    table = np.zeros(1 << 64 - int(shift), bool)
    table[(two ^ np.repeat(salt, np.diff(other))) >> shift] = True
    inside = table[(one ^ salt[row]) >> shift]
    seen = np.append(0, np.cumsum(inside))
    begins = np.flatnonzero(seen[least:] - seen[:-least] >= least // 2) if len(one) >= least else row[:0]
    return np.unique(row[begins[begins + least <= first[row[begins] + 1]]])


def _name() -> Column:
    """Tells apart the texts of a document that is there twice."""
    return F.xxhash64("text").bitwiseAND(0x7FFFFFFF).alias("name")


def _packed(texts: DataFrame) -> DataFrame:
    """The texts compressed, since they are shuffled once for every document that they may repeat."""
    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = zstandard.ZstdCompressor(level=6)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("name"), pa.array([tool.compress(x.as_py().encode()) for x in batch.column("text")], pa.binary())], ["doc_id", "name", "body"])

    return texts.mapInArrow(shrink, schema_of(texts, ["doc_id", "name"], "body binary"))


def _unpacked(bodies: pa.Array) -> pa.Array:
    tool = zstandard.ZstdDecompressor()
    return pa.array([tool.decompress(x.as_py()).decode() for x in bodies], pa.string())


def _few_at_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches cut so that both texts of all pairs together stay small, or one pair is left."""
    for batch in batches:
        size = np.cumsum([len(x) + len(y) for x, y in zip(*([x.as_buffer() for x in batch.column(c)] for c in ("body", "first_body")))])
        edges = np.flatnonzero(np.diff(size // PAIR_BYTES, prepend=-1))
        for begin, end in zip(edges, np.append(edges[1:], len(size))):
            yield batch.slice(begin, end - begin)


def repeated_passages(docs: DataFrame, words: int = 50, similarity: float = 0.8, functions: int = 6) -> DataFrame:
    """Passages of at least `words` words that a document shares with an earlier one (smaller doc_id):
    doc_id, name (hash of its text), begin_word and end_word (exclusive), first_doc_id,
    first_begin_word, first_end_word and similarity.

    Exact repeats are always found, with the first document that has them. Of passages with a
    similarity of 0.8 one in 20 has no common pair of hashes. Documents without repeats have no row.
    Null and short texts share nothing, repeated rows count once, and rows without a doc_id are left
    out, as nothing could refer to them."""
    least = words - WORDS + 1
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", _name(), "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in ta.slices(batches, limit=ta.SMALL_SLICE_BYTES):
            _, hashes, first = _shingles(part.column("text"))
            key, n = np.unique(np.concatenate([k for k, *_ in _keys(hashes, first, least, functions)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n, pa.int64())], ["key", "n"])

    common = stored(texts.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).where("n > 1").select("key"))
    table = docs.sparkSession.sparkContext.broadcast(bloom.build(common, "key", common.count()))

    def beside(exact: bool) -> DataFrame:
        """Texts beside others that have the same stretch, or the same two hashes: doc_id, name and begin of both."""
        def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in ta.slices(batches, limit=ta.SMALL_SLICE_BYTES):
                _, hashes, first = _shingles(part.column("text"))
                centres = []
                for key, *window in _keys(hashes, first, least, functions):
                    hit = bloom.hits(table.value, key)
                    centres.append(_centres([x[hit] for x in window], least, len(hashes)))
                if exact:
                    begins = np.flatnonzero(np.minimum.reduce(centres) >= 0)
                    key = _contents(hashes, begins, least)
                else:
                    key, begins = _pairs_of_hashes(hashes, centres)
                row = np.searchsorted(first, begins, "right") - 1
                new = np.unique(ta.mixed(key) + row.astype(np.uint64), return_index=True)[1]  # each key once a text
                row, name = row[new], np.asarray(part.column("name"), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(key[new].view(np.int64)), part.column("doc_id").take(pa.array(row)), pa.array(name[row] << 32 | (begins[new] - first[row]))], ["key", "doc_id", "at"])

        rows = texts.mapInArrow(offer, type(texts.schema)([*type(texts.schema).fromDDL("key long"), texts.schema["doc_id"], *type(texts.schema).fromDDL("at long")]))
        names = ["doc_id", "at", "first_doc_id", "first_at"]
        result = type(texts.schema)([texts.schema["doc_id"], *type(texts.schema).fromDDL("at long"), type(texts.schema["doc_id"])("first_doc_id", texts.schema["doc_id"].dataType), *type(texts.schema).fromDDL("first_at long")])
        led = rows.repartition("key").sortWithinPartitions("key", "doc_id", "at").mapInArrow(lambda batches: _followers(batches, not exact, names), result)
        name, begin = (lambda c: F.shiftright(c, 32)), (lambda c: F.col(c).bitwiseAND(0xFFFFFFFF))
        return led.where("doc_id != first_doc_id").select("doc_id", name("at").alias("name"), begin("at").alias("begin"), "first_doc_id", name("first_at").alias("first_name"), begin("first_at").alias("first_begin"))

    same = beside(True).select("doc_id", "name", "begin", "first_doc_id", (F.col("first_begin") - F.col("begin")).alias("shift"))
    order = Window.partitionBy("doc_id", "name").orderBy("first_doc_id", "shift", "begin")
    gap = F.coalesce((F.lag("first_doc_id").over(order) != F.col("first_doc_id")) | (F.lag("shift").over(order) != F.col("shift")) | (F.col("begin") - F.lag("begin").over(order) > least), F.lit(True))
    runs = same.withColumn("new", gap.cast("int")).withColumn("run", F.sum("new").over(order))
    exact = stored(runs.groupBy("doc_id", "name", "run").agg(F.min("begin").alias("begin_word"), (F.max("begin") + words).alias("end_word"), F.first("first_doc_id").alias("first_doc_id"), F.first("shift").alias("shift"))
                   .select("doc_id", "name", "begin_word", "end_word", "first_doc_id", (F.col("begin_word") + F.col("shift")).alias("first_begin_word"), (F.col("end_word") + F.col("shift")).alias("first_end_word"), F.lit(1.0).alias("similarity")))
    covered = exact.select(F.col("doc_id").alias("in_id"), F.col("name").alias("in_name"), "begin_word", "end_word")
    near = beside(False).join(covered, (F.col("doc_id") == F.col("in_id")) & (F.col("name") == F.col("in_name")) & (F.col("begin") >= F.col("begin_word")) & (F.col("begin") + words <= F.col("end_word")), "left_anti")
    pairs = stored(near.select("doc_id", "name", "first_doc_id", "first_name").distinct())
    wanted = pairs.select("doc_id", "name").unionByName(pairs.select(F.col("first_doc_id").alias("doc_id"), F.col("first_name").alias("name"))).distinct()
    ids = bloom.build(wanted.select(F.xxhash64("doc_id", "name").alias("key")), "key", wanted.count())
    needed = _packed(texts.where(bloom.may_contain(ids, F.xxhash64("doc_id", "name")))).dropDuplicates(["doc_id", "name"])
    both = pairs.join(needed, ["doc_id", "name"]).join(needed.toDF("first_doc_id", "first_name", "first_body"), ["first_doc_id", "first_name"])
    schema = exact.schema

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _few_at_once(batches):
            text = _unpacked(part.column("body"))
            w, one, first = _shingles(text)
            _, two, other = _shingles(_unpacked(part.column("first_body")))
            rows = []
            for r in _promising(one, first, two, other, least):
                for i, j, k, l, alike in shared_passages(one[first[r] : first[r + 1]], two[other[r] : other[r + 1]], least, similarity):
                    rows.append((r, i, min(j + WORDS - 1, w.first[r + 1] - w.first[r]), k, l + WORDS - 1, alike))
            if rows:
                r, *columns = map(np.array, zip(*rows))
                ends = [pa.array(c) for c in columns]
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(r)), part.column("name").take(pa.array(r)), *ends[:2], part.column("first_doc_id").take(pa.array(r)), *ends[2:]], schema.names)

    return exact.unionByName(both.select("doc_id", "name", "body", "first_doc_id", "first_body").mapInArrow(verify, schema))


def without_repeats(docs: DataFrame) -> DataFrame:
    """`docs`, all columns and rows, with every passage cut from `text` that an earlier document has
    too. The first document with a passage keeps it."""
    spans = repeated_passages(docs).groupBy(F.col("doc_id").alias("id"), "name").agg(F.sort_array(F.collect_set(F.struct("begin_word", "end_word"))).alias("spans"))

    @F.pandas_udf("string")
    def cut(texts, all_begins, all_ends):
        data, at = ta.text_bytes(pa.array(texts, pa.string()))
        w, out = ta.words(data, at, ta.NON_SPACE), []
        for i, (text, begins, ends) in enumerate(zip(texts, all_begins, all_ends)):
            if begins is None:
                out.append(None)
                continue
            parts, done = [], at[i]
            for begin, end in zip(w.begins[w.first[i] + begins], w.ends[w.first[i] + ends - 1]):
                parts.append(data[done : max(done, begin)].tobytes())
                done = max(done, end)
            out.append(b"".join([*parts, data[done : at[i + 1] - 1].tobytes()]).decode())
        return texts.__class__(out, dtype=object)

    packed = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("id"), _name())
    joined = packed.join(spans, ["id", "name"], "left")
    text = F.when(F.col("spans").isNotNull(), F.col("doc.text"))
    return joined.select(F.col("doc").withField("text", F.coalesce(cut(text, "spans.begin_word", "spans.end_word"), "doc.text")).alias("doc")).select("doc.*")
