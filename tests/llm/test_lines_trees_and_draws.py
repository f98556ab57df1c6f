"""Repeated lines, Merkle proofs and importance resampling against brute force. All texts are made up."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from regiopanel.llm import linededup, merkle, resampling

SPACE = " \t\n\x0b\f\r"


def fold(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def without_common_lines(docs):
    """docs: (doc_id, text) pairs. Lines in three documents or more stay in the last one only."""
    having = {}
    for key, text in docs:
        for line in (text or "").split("\n"):
            k = fold(line.strip(SPACE))
            if key is not None and len(k) >= 20:
                having.setdefault(k, set()).add(key)
    gone = {k: max(ids) for k, ids in having.items() if len(ids) >= 3}
    out = []
    for key, text in docs:
        lines = (text or "").split("\n")
        kept = [x for x in lines if key is None or gone.get(fold(x.strip(SPACE)), key) == key]
        out.append((key, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def test_repeated_lines_match_brute_force(spark):
    draw = random.Random(5)
    menu = [f"Home | About | Contact | item {k}" for k in range(30)] + ["short", "", "é" * 20, "é" * 19, "É" * 20, " ü " * 9]
    texts = [None, "", "\n", "  \n\n", "x" * 100_000, "one line\r\n" * 50, *("\n".join(draw.choice([str.upper, str, lambda x: f"\t {x}  "])(draw.choice(menu)) for _ in range(draw.randrange(12))) for _ in range(120))]
    docs = [*enumerate(texts), (7, "Home | About | Contact | item 1"), (None, "Home | About | Contact | item 1"), (3, None)]
    rows = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, n_lines int, hashes string")
    got = linededup.cut_documents(rows).select("document.*", "n_lines", "n_dropped").collect()
    expected = without_common_lines(docs)
    assert sorted(((r[0], r[4], r[5], r[1] or "") for r in got), key=str) == sorted(expected, key=str)
    assert sum(n for *_, n, _ in expected) > 100
    assert linededup.without_repeated_lines(rows).schema == rows.schema
    assert linededup.without_repeated_lines(rows.limit(0)).count() == 0


def node(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes, i):
    """The root over `nodes`, and the siblings of node i on the way up."""
    beside = []
    while len(nodes) > 1:
        pair = nodes[i & ~1:(i & ~1) + 2]
        beside.append((i & 1, pair[1 - (i & 1)] if len(pair) > 1 else ""))
        nodes, i = [node(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)], i >> 1
    return nodes[0], beside


@pytest.mark.parametrize("height", [2, 10])
def test_proofs_match_a_plain_tree(spark, height):
    groups = {None: 1, "de": 5, "en": 37, "fr": 8, "xx": 1, "zz": 17}
    rows = [(100 * g + i, name, node(f"{name}{i}")) for g, (name, n) in enumerate(groups.items()) for i in range(n)]
    received = [(*r, None if r[0] == 203 else node("tampered", r[2]) if r[0] % 7 == 0 else r[2]) for r in rows]
    shuffled = random.Random(1).sample(received, len(received))
    got = {r.doc_id: r for r in merkle.proofs(spark.createDataFrame(shuffled, "doc_id long, `group` string, leaf string, received string"), height).collect()}
    leaves = {name: [r[2] for r in rows if r[1] == name] for name in groups}
    subroots = [climb(x, 0)[0] for x in leaves.values()]
    for key, name, leaf, copy in received:
        subroot, low = climb(leaves[name], key % 100)
        root, high = climb(subroots, [*groups].index(name))
        folded = copy
        for right, other in [*low, *high]:
            folded = copy and (node(other, folded) if right else node(folded, other))
        proof = node(*(other for _, other in [*low, *high]))
        assert tuple(got[key]) == (key, leaf, subroot, root, proof, folded, folded == root)
    assert len(got) == len(rows) and {k for k, r in got.items() if not r.verified} == {k for k, *_ in rows if k % 7 == 0 or k == 203}


def test_proofs_of_odd_tables(spark):
    schema = "doc_id long, `group` string, leaf string, received string"
    assert merkle.proofs(spark.createDataFrame([], schema)).count() == 0
    alone = merkle.proofs(spark.createDataFrame([(None, None, "a", "a")], schema)).collect()
    assert [tuple(r) for r in alone] == [(None, "a", "a", "a", node(), "a", True)]
    twice = merkle.proofs(spark.createDataFrame([(1, "x", "a", "a"), (1, "x", "a", "a"), (2, "x", "b", "b")], schema)).collect()
    assert len(twice) == 3 and all(r.verified and r.root == node(node("a", "a"), node("b")) for r in twice)
    fields = spark.sql("select 12 as a, 'é' as b, cast(null as string) as c").select(merkle.leaf_digest("a", "b", "c")).first()[0]
    assert fields == node("2:12", "2:é", "-")


def test_checksums_of_many_ranges():
    data = np.frombuffer(bytes(random.Random(2).randbytes(4000)), np.uint8)
    begins = np.arange(0, 3000, 60)
    ends = begins + np.arange(50) ** 2 % 130
    before = (begins * 7919).astype(np.uint32)
    assert resampling.crc32(data, begins, ends, before).tolist() == [zlib.crc32(data[i:j].tobytes(), int(c)) for i, j, c in zip(begins, ends, before)]


def test_draws_match_brute_force(spark):
    draw = random.Random(3)
    texts = [None, "", "!?", "Wörter " * 30, "ab " * 5000, "z" * 3000, *(" ".join(draw.choice(["Alpha", "beta", "GAMMA", "été", "x1"]) for _ in range(draw.randrange(60))) for _ in range(150))]
    items = ["beta beta gamma", None, "été x1 beta"]

    def features(text):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text or ""))
        return len(w), [zlib.crc32(x.encode()) % 10_000 for x in [*w, *map(" ".join, zip(w, w[1:]))]]
    corpus, target = np.zeros(10_000), np.zeros(10_000)
    for counts, some in ((corpus, texts), (target, items)):
        for text in some:
            np.add.at(counts, features(text)[1], 1)
    expected, able = {}, []
    for i, text in enumerate(texts):
        n, buckets = features(text)
        gain = [math.floor(1000 * math.log((target[b] + 1) * (corpus.sum() + 10_000) / ((corpus[b] + 1) * (target.sum() + 10_000)))) for b in buckets]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        expected[i] = (i, len(buckets), weight, score)
        able += [(-score, i)] * (n >= 20)
    rank = {i: k + 1 for k, (_, i) in enumerate(sorted(able)[:len(able) * 25 // 100])}
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    got = resampling.resampled(docs, spark.createDataFrame([(t,) for t in items], "text string")).collect()
    assert {r.doc_id: tuple(r) for r in got} == {i: (*x, rank.get(i)) for i, x in expected.items()} and len(rank) > 20
    assert resampling.resampled(docs.limit(0), docs.limit(0)).count() == 0


def test_cutoff_is_exact_for_ties_and_skewed_partitions(spark):
    keys = [(k % 7, k % 50) for k in range(3000)] + [(3, 3)] * 3000
    df = spark.createDataFrame(keys, "a long, b long").repartition(9, "a")
    for wanted in (1, 2000, 5999, 6000):
        assert resampling.cutoff(df, wanted, few=100) == sorted(keys)[wanted - 1]
