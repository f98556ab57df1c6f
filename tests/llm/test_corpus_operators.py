"""Corpus operators against brute force, round trips and held-out rows. All texts are made up."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from regiopanel.llm import bloom, chat, components, decontaminate, language, neardup, outliers, packing, quality, substring, toxicity, urls

ODD = [None, "", " \n\t", "a", "word " * 3000, "é€ß " * 7, "same text again here now", "same text again here now"]


def prose(seed, n, words=400):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(words)}" for _ in range(n))


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_near_duplicates_match_brute_force(rows):
    texts = [*ODD]
    for seed in range(6):
        words = prose(seed, 150).split()
        for edits in (0, 0, 1, 2, 3):
            copy = list(words)
            for k in range(edits):
                copy[20 + 40 * k] = f"edit{seed}{edits}{k}"
            texts.append(" ".join(copy))
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if (w := split(t)) else set() for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                x, y = sorted((root[i], root[j]))
                root = [x if r == y else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in neardup.near_duplicates(rows(texts)).collect()}
    assert got == {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


def test_large_clusters_are_compared_across_blocks(rows, monkeypatch):
    monkeypatch.setattr(neardup, "BLOCK", 4)
    words = prose(1, 200).split()
    chain = [list(words)]
    for k in range(12):  # each text is close to the next, the ends are not close to each other
        chain.append([*chain[-1]])
        chain[-1][10 + 15 * k] = f"new{k}"
    got = neardup.near_duplicates(rows([" ".join(x) for x in chain])).collect()
    assert {r.component_id for r in got} == {0}


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "u long, v long")
    got = {r.node: r.root for r in components.components(edges).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_repeated_passages_are_found_and_cut_once(rows):
    passage = prose("shared", 70, 10_000)
    texts = [*ODD, prose(11, 90, 9_000) + " " + passage, "Début. " + passage + " " + prose(12, 30, 9_000), prose(13, 300, 9_000), passage]
    docs = rows(texts)
    found = substring.repeated_passages(docs).collect()
    assert {(r.doc_id, r.first_doc_id) for r in found} == {(9, 8), (11, 8)}
    span = next(r for r in found if r.doc_id == 9)
    assert " ".join(texts[9].split()[span.begin_word:span.end_word]) == passage and span.similarity == 1
    left = {r.doc_id: r.text for r in substring.without_repeats(docs).collect()}
    assert left[8] == texts[8] and passage not in left[9] and left[11] == "" and left[10] == texts[10] and len(left) == len(texts)


def test_passages_are_found_where_earlier_texts_share_phrases_of_them(rows):
    texts = []
    for n in range(12):
        passage = prose(f"whole{n}", 50, 10_000)
        words = passage.split()
        edited = " ".join([*words[:25], "new", *words[25:]])
        phrases = [words[k:k + 12] for k in range(0, 40, 8)] if n % 2 else [words[:45]]
        texts += [" ".join([prose(f"{n}a{k}", 40, 9_000), *phrase, prose(f"{n}b{k}", 40, 9_000)]) for k, phrase in enumerate(phrases)]
        texts += [f"{prose(f'{n}c', 60, 9_000)} {passage}", f"{prose(f'{n}d', 60, 9_000)} {edited if n % 4 == 3 else passage}"]
    later = {i for i, text in enumerate(texts) if i and text.split()[-20:] == texts[i - 1].split()[-20:]}
    assert len(later) == 12 and {(r.doc_id, r.first_doc_id) for r in substring.repeated_passages(rows(texts)).collect()} == {(i, i - 1) for i in later}


def test_repeats_between_later_texts_are_found_although_the_first_differs(rows):
    texts = []
    for n in range(150):
        passage = prose(f"exact{n}", 50, 10_000).split()
        other = [*passage[:23], "a", "b", "c", "d", *passage[27:]]
        last = [*passage[:20], "new", *passage[21:]] if n % 10 == 9 else passage
        texts += [" ".join([prose(f"{n}{k}", 40, 9_000), *part, prose(f"{k}{n}", 40, 9_000)]) for k, part in enumerate((other, passage, last))]
    found = {(r.doc_id, r.first_doc_id) for r in substring.repeated_passages(rows(texts)).collect()}
    exact = {(3 * n + 2, 3 * n + 1) for n in range(150) if n % 10 != 9}
    assert exact <= found and not {i for i, _ in found} - {3 * n + 2 for n in range(150)}
    assert sum((3 * n + 2, 3 * n + 1) in found for n in range(9, 150, 10)) >= 13


def test_passages_that_the_first_text_has_twice_are_placed_by_their_own_shingles():
    def found(a, b):
        return {k for i, j, *_ in substring.shared_passages(np.array(a, np.uint64), np.array(b, np.uint64), 46, 0.8) for k in range(i, j)}
    notice, phrase, half = range(1000, 1050), range(2000, 2008), range(1000, 1030)
    first = [*notice, *range(3000, 3100), *phrase, *range(3200, 3300), *notice]
    assert found([*range(5000, 5040), *phrase, *range(5100, 5130), *notice, *range(5200, 5220)], first) == set(range(78, 128))
    assert found([*phrase, *range(5100, 5130), *notice], [*half, *range(3000, 3100), *notice, *phrase, *half]) == set(range(38, 88))
    assert found([1, 2, 3] * 1000, [*range(50, 90), *[1, 2, 3] * 40]) == set(range(3000))


def test_filters_keep_all_columns_whatever_their_names(rows, spark):
    names = ["doc", "id", "name", "spans", "kept_key", "found_key", "span_doc_id", "component_id"]
    passage = prose("twice", 60, 9_000)
    docs = rows([*ODD, passage, passage, f"{prose(1, 80, 9_000)} {passage}"]).withColumns({n: F.lit(n) for n in names})
    items = spark.createDataFrame([(1, " ".join(passage.split()[:12]))], "item_id long, text string")
    for result, n in ((neardup.without_near_duplicates(docs, 80), 9), (substring.without_repeats(docs), 11), (decontaminate.clean_documents(docs, items), 8)):
        got = result.collect()
        assert result.columns == docs.columns and len(got) == n and all(r[c] == c for r in got for c in names)


def test_contamination_matches_brute_force(spark, rows):
    item, short = prose("item", 25), "only Three words"
    items = spark.createDataFrame([(7, item), (10, short), (8, None), (9, ""), (11, item)], "item_id long, text string")
    words = item.split()
    texts = [*ODD, prose(3, 50) + " " + " ".join(words[4:16]) + "; tail", "x only, three WORDS x", " ".join(words[:9]), item]
    runs = {tuple(words[i:i + 10]): {"7", "11"} for i in range(16)} | {("only", "three", "words"): {"10"}}
    got = {r.doc_id: r for r in decontaminate.contaminated_documents(rows(texts), items).collect()}
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        hit, ids = set(), set()
        for run, names in runs.items():
            for k in range(len(w) - len(run) + 1):
                if tuple(w[k:k + len(run)]) == run:
                    hit |= set(range(k, k + len(run)))
                    ids |= names
        digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        assert tuple(got[i])[1:] == (len(w), len(hit), len(ids), digest, bool(hit))


def test_packing_is_an_exact_round_trip(rows):
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [*ODD, "a<|endoftext|>b", "x" * 5000, *(prose(i, 40 * i) for i in range(1, 30))]
    pieces = packing.packed(rows(texts), packing.vocabulary()).collect()
    for i, text in enumerate(texts):
        ids, at = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for p in sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids) and p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    sequences = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert sequences.get(p.sequence_id, 0) == p.offset
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 1024 and sum(n < 1024 for n in sequences.values()) <= 8


def test_long_white_space_gets_the_same_tokens():
    tokenizers = pytest.importorskip("tokenizers")
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoding = packing.encoder(packing.vocabulary())
    for text in ("a" + " " * 120_000 + "b  c", "x" + "\n" * 150_000, " " * 200_000 + "é", "a \n" * 50_000 + "\t" * 100_001 + "<|endoftext|>" + " " * 100_005 + "\nz"):
        assert packing.token_ids(encoding, text)[:-1].tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(packing.token_ids(encoding, " " * 1_000_000 + "b")) == 1_000_001


def test_statistics_and_outliers(rows):
    clean = [prose(i, 120, 5_000) for i in range(150)]
    junk = ["### ".join(prose(i, 120, 5_000).split()) for i in range(900, 905)]
    texts = [*ODD, "a b c\nx\na b c\nx a b c", *clean, *junk]
    got = {r.doc_id: r for r in outliers.quality_rules(rows(texts)).collect()}
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\x0b\f\r")]
        runs = [tuple(w[k:k + 3]) for k in range(len(w) - 2)]
        many = {r for r in runs if runs.count(r) > 1} if len(runs) < 500 else set(runs)
        repeated = {k + j for k, r in enumerate(runs) if r in many for j in range(3)}
        expected = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i])[1:6] == expected
        assert got[i].base_failed == (len(w) < 50 or 2 * len(repeated) > len(w))
    start = len(ODD) + 1
    assert all(got[i].kept for i in range(start, start + 150)) and not any(got[i].kept for i in range(start + 150, len(texts)))


def test_texts_with_a_few_percent_of_symbols_are_outliers_among_clean_ones(rows):
    def text(seed, every):
        return " ".join(w + "#" * (every > 0 and k % every == 0) for k, w in enumerate(prose(seed, 120, 5_000).split()))
    texts = [*(text(i, 0) for i in range(150)), text(800, 120), *(text(900 + every, every) for every in (3, 2))]  # the last two: made-up junk
    shares = [t.count("#") / len(t.replace(" ", "")) for t in texts[151:]]
    assert 0.05 < shares[0] < shares[1] < 0.15
    kept = {r.doc_id: r.kept for r in outliers.quality_rules(rows(texts)).collect()}
    assert all(kept[i] for i in range(151)) and not any(kept[i] for i in range(151, 153))


def test_small_sources_and_languages_are_judged_by_larger_groups(rows):
    clean = [prose(i, 120, 5_000) for i in range(150)]
    junk = ["### ".join(prose(i, 120, 5_000).split()) for i in (900, 901, 902)]
    texts = [*clean, *clean[:4], *junk]
    more = {"source": [*["large"] * 150, *["small"] * 2, *["rare"] * 2, "small", "rare", None], "lang": [*["en"] * 152, "xx", "xx", "en", "xx", None]}
    got = {r.doc_id: r for r in outliers.quality_rules(rows(texts, **more)).collect()}
    assert len(got) == len(texts) and all(r.distance is not None for r in got.values())
    assert all(got[i].kept for i in range(154)) and not any(got[i].kept for i in range(154, 157))


def test_longest_listed_url_wins(spark):
    pages = spark.createDataFrame([(1, "http://a.Example.com/en/x?q#f"), (2, "https://www.example.com/en/"), (3, "http://example.org"), (4, None), (5, "no scheme"), (1, "http://com"),
                                   (None, "http://x.com/")], "page_id long, url string")
    listed = spark.createDataFrame([("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), (None, "/", "block")], "host string, path string, verdict string")
    got = sorted(map(tuple, urls.judged_urls(pages, listed).collect()), key=str)
    assert got == sorted([(1, "a.example.com", "/en/x", "example.com/en/", "block"), (2, "www.example.com", "/en/", "www.example.com/en/", "allow"), (3, "example.org", "", None, "allow"),
                          (4, "", "", None, "allow"), (5, "", "", None, "allow"), (1, "com", "", None, "allow"), (None, "x.com", "/", "com/", "allow")], key=str)
    assert urls.judged_urls(pages, listed.limit(0)).count() == 7


def test_bloom_filter_has_no_false_negatives(spark):
    keys = spark.range(3000).selectExpr("xxhash64(id) AS key")
    table = bloom.build(keys, "key", 3000)
    mine = np.array([r.key for r in keys.collect()])
    others = np.array([r.key for r in spark.range(5000, 25000).selectExpr("xxhash64(id) AS key").collect()])
    assert len(bloom.hits(table, mine)) == 3000 and len(bloom.hits(table, others)) < 400


def test_only_the_longest_snapshots_are_rendered(spark):
    turns = [("a", 0, "user", "hi"), ("a", 0, "user", "hi"), ("b", 0, "user", "hi"), ("b", 1, "bot", "hello"), ("c", 0, "user", "hi"), ("c", 1, "bot", "hello"),
             ("d", 0, "bot", "hi"), ("e", 0, None, None), (None, 0, "user", "lost")]  # made-up chats
    got = chat.rendered_conversations(spark.createDataFrame(turns, "conv_id string, turn int, role string, text string")).collect()
    assert {tuple(r) for r in got} == {("b", 2, 2, "<|user|>\nhi\n<|bot|>\nhello\n"), ("d", 1, 1, "<|bot|>\nhi\n"), ("e", 1, 1, "<||>\n\n")}


def test_forward_backward_equals_enumeration():
    draw = np.random.default_rng(1)
    logits, move = draw.normal(size=(2, 4)), draw.normal(size=(2, 2))
    total = np.zeros((2, 4))
    for path in np.ndindex(2, 2, 2):
        weight = np.exp(sum(logits[y, t] for t, y in enumerate(path)) + sum(move[a, b] for a, b in zip(path, path[1:])))
        total[list(path), range(3)] += weight
    total[:, 3] = np.exp(logits[:, 3])
    assert np.allclose(language.marginals(logits, np.array([0, 3, 4]), move), total / total.sum(0))


def test_languages_of_held_out_and_odd_texts(spark):
    def sentence(seed, syllables):
        draw = random.Random(seed)
        return " ".join("".join(draw.choices(syllables, k=3)) for _ in range(30))
    made = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "eit"]}
    texts = [(i, sentence(i, made[lang]), lang) for i in range(80) for lang in [("aa", "bb")[i % 2]]]
    texts += [(100, None, "aa"), (101, "12 €", "aa"), (None, "katomi", None)]
    got = language.document_languages(spark.createDataFrame(texts, "doc_id long, text string, lang string")).collect()
    assert all(r.lang_pred == ("aa", "bb")[r.doc_id % 2] for r in got if r.doc_id is not None and r.doc_id < 100)
    assert [(r.lang_pred, r.score) for r in got if r.doc_id in (100, 101)] == [("und", 0)] * 2 and len(got) == 83
    assert any(r.held_out for r in got)


def test_toxic_sentences_are_located_from_document_labels(spark, rows):
    texts = [prose(i, 40, 300) + ". " + (f"you vile{i % 2} one. " if i % 3 == 0 else "") + prose(-i, 20, 300) for i in range(450)]
    long = ". ".join(t for i, t in enumerate(texts) if i % 3) + ". "
    texts += [long * 100, long + "you vile1 one. " + long]  # 60,000 clean sentences, and one bad among 1,200
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(450)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in toxicity.toxicity_scores(rows(texts), labels).collect()}
    assert all(got[i].held_out == (zlib.crc32(str(i).encode()) % 3 == 1) for i in got)
    assert all(got[i].predicted == (i % 3 == 0) for i in range(450))
    assert got[450].predicted == 0 and got[451].predicted == 1
    for i in (*range(0, 450, 3), 451):
        assert "vile" in texts[i].encode()[got[i].sentence_begin:got[i].sentence_end].decode() and got[i].sentence_score > 0.5


def test_quality_trees_on_held_out_texts(spark, rows):
    texts = [*ODD, *(prose(i, 100) if i % 2 else "$$ ".join(prose(i, 100).split()) for i in range(200))]
    labels = spark.createDataFrame([(i, i % 2) for i in range(len(ODD), len(texts))] + [(None, 1), (3, None)], "doc_id long, quality int")
    got = quality.quality_scores(rows(texts), labels).collect()
    assert len(got) == len(texts) and all(r.predicted == r.doc_id % 2 for r in got if r.doc_id >= len(ODD))
    assert quality.good_documents(rows(texts), labels).columns == ["doc_id", "text", "lang", "source", "key"]


def test_empty_tables(spark, rows):
    none, labels = rows(ODD).limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (neardup.near_duplicates(none), substring.repeated_passages(none), decontaminate.contaminated_documents(none, items), outliers.quality_rules(none),
                   packing.packed(none, packing.vocabulary()), language.document_languages(none), toxicity.toxicity_scores(none, labels), quality.quality_scores(none, labels)):
        assert result.count() == 0
    assert decontaminate.contaminated_documents(rows(ODD), items).count() == len(ODD)
    assert toxicity.toxicity_scores(rows(ODD), labels).count() == len(ODD)


def test_repetitive_texts_that_differ_too_much_are_not_tried_shift_by_shift(monkeypatch):
    tried, alike = [], substring._alike
    monkeypatch.setattr(substring, "_alike", lambda *given: tried.append(1) or alike(*given))
    one, other = np.arange(60, dtype=np.uint64), np.arange(60, dtype=np.uint64)
    other[::4] += np.uint64(1000)
    assert substring.shared_passages(np.tile(one, 20), np.tile(other, 20), 46, 0.8) == []
    assert not tried
    other[::4] -= np.uint64(1000)
    assert substring.shared_passages(np.tile(one, 20), np.tile(other, 20), 46, 0.8) == [(0, 1200, 0, 1200, 1.0)]


def test_similarity_is_the_same_by_hashes_and_by_numbers():
    one, two = np.array([3, 1, 1, 2]), np.array([2, 2, 5, 1])
    assert substring._jaccard(one, two, 0) == substring._jaccard(one, two, 6) == 0.5
