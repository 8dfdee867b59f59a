"""Phrases, ranked search and the n-gram join against brute force.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from math import floor, log

import numpy as np
import pytest

from tidemark.llm import jaccard_join, phrases, ranked_search
from tidemark.llm.staging import staged

SCHEMA = "doc_id long, text string, lang string, n long, score string, a long, rank string, size int"
WORDS = ["ka", "lo", "mi", "é", "ru", "Sa", "Zürich", "new", "york", "city", "x1"]


def _prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    text = "".join(draw.choice(WORDS) + draw.choice([" ", " ", " ", "  ", "\t", ", ", ". ", "\n"]) for _ in range(words))
    return text + " ".join(["New York  City", "hall"] * draw.randrange(3))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base = _prose(1, 400)
    edited = base.split(" ")
    edited[50] = "changed"
    edits = []
    for i in range(30):  # near copies of each other, not all of them near to the first
        copy = base.split(" ")
        for k in range(i):
            copy[(k * 37 + i) % len(copy)] = f"edit{i}x{k}"
        edits.append(" ".join(copy))
    return [base, None, "", " \t\n ", base, " ".join(edited), "?!.", "one", "one two", "ONE two", "x" * 5_000, "漢字 かな " * 40,
            _prose(2, 6_000), *edits, *(_prose(seed, 60) for seed in range(3, 40))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, ["en", "fr", None][i % 3], 1, "old", 2, "old", 3) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")


def _collocations(rows, support: int, longest: int, top: int):
    counts, total = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\n-\r]", _lower(text)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    often = {key: n for key, n in counts.items() if len(key[1]) > 1 and n >= support}
    covered = defaultdict(int)
    for (lang, phrase), n in often.items():
        for size in range(2, len(phrase)):
            for i in range(len(phrase) - size + 1):
                part = lang, phrase[i:i + size]
                covered[part] = max(covered[part], n)
    found = defaultdict(list)
    for (lang, phrase), n in often.items():
        if 100 * covered[lang, phrase] < 80 * n:
            score, k = min((2_000_000 * n // (counts[lang, phrase[:k]] + counts[lang, phrase[k:]]), k) for k in range(1, len(phrase)))
            found[lang].append((-score, -n, " ".join(phrase).encode(), counts[lang, phrase[:k]], counts[lang, phrase[k:]]))
    return {(lang, i + 1, phrase.decode(), -n, left, right, total[lang], -score)
            for lang, rows in found.items() for i, (score, n, phrase, left, right) in enumerate(sorted(rows)[:top])}


@pytest.mark.parametrize("support,longest,top", [(30, 4, 2000), (3, 4, 40), (9, 2, 5), (1, 3, 3000)])
def test_collocations_match_brute_force(docs, texts, support, longest, top):
    want = _collocations([(text, ["en", "fr", "und"][i % 3]) for i, text in enumerate(texts)], support, longest, top)
    got = phrases.collocations(docs.repartition(5), support, longest, top).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_collocation_scores_beyond_64_bits(spark, monkeypatch):
    counts = [("en", None, 0, 9 * 10**18), ("en", "a", 1, 6 * 10**18), ("en", "b", 1, 5 * 10**18), ("en", "a b", 2, 5 * 10**18)]
    monkeypatch.setattr(phrases, "count_phrases", lambda *_: spark.createDataFrame(counts, "lang string, phrase string, words int, n long"))
    row = phrases.collocations(spark.createDataFrame([], SCHEMA)).first()
    assert (row.phrase, row.score) == ("a b", 2_000_000 * 5 // 11)


def test_phrase_filter_may_be_full(docs, texts, monkeypatch):
    from tidemark.llm.hash_filter import HashFilter

    monkeypatch.setattr(HashFilter, "holds", lambda self, hashes: hashes == hashes)
    want = _collocations([(text, ["en", "fr", "und"][i % 3]) for i, text in enumerate(texts)], 5, 4, 100)
    assert {tuple(r) for r in phrases.collocations(docs, 5, 4, 100).collect()} == want


def test_only_phrases_with_support_in_all_are_counted_again(spark, monkeypatch):
    from tidemark.llm.hash_filter import HashFilter

    made, sizes = HashFilter.of, []
    monkeypatch.setattr(HashFilter, "of", lambda hashes: sizes.append(hashes.count()) or made(hashes))
    rows = [(f"often seen. rare{i} word{i}", "en") for i in range(10) for _ in range(5)]
    found = phrases.collocations(spark.createDataFrame(rows, "text string, lang string").coalesce(1)).collect()
    assert [(r.phrase, r.a) for r in found] == [("often seen", 50)]
    assert sizes == [3, 0]  # often, seen, often seen


def test_counts_of_phrases_take_few_bytes():
    hashes = np.random.default_rng(3).integers(0, 1 << 63, 1 << 20, dtype=np.uint64) * np.uint64(2)
    hashes[:100] = hashes[0]
    batch, = phrases.packed_counts(hashes.copy(), 30)
    assert batch.nbytes < 4 * len(hashes)
    found = {}
    for part, size, packed in zip(*(column.to_pylist() for column in batch.columns)):
        keys, counts = phrases.unpacked_counts(size, packed)
        found.update(zip((keys.astype(np.int64) + (part << phrases.RANGE_BITS)).tolist(), counts.tolist()))
    short, n = np.unique(phrases._short(hashes), return_counts=True)
    assert found == dict(zip(short.tolist(), np.minimum(n, 30).tolist()))


def _ranked(items, texts, top: int):
    term = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
    counts = [Counter(term.findall(_lower(text))) for text in texts]
    filled, length = sum(map(bool, counts)), sum(sum(c.values()) for c in counts)
    df = Counter(t for c in counts for t in c)
    for item, text in items:
        weights = {t: floor(1000 * log((2 * filled + 2) / (2 * df[t] + 1))) for t in set(term.findall(_lower(text)))}
        scores = []
        for i, found in enumerate(counts):
            m = 10 + 90 * sum(found.values()) * filled // length
            scores.append((-sum(w * (10**9 * found[t] // (1000 * found[t] + 8 * m)) for t, w in weights.items() if t in found), i))
        yield from ((item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top]) if score)


@pytest.mark.parametrize("index_terms,held", [(1 << 20, 1 << 21), (4, 8)])
def test_ranked_search_matches_brute_force(spark, docs, texts, nothing, monkeypatch, index_terms, held):
    monkeypatch.setattr(ranked_search, "INDEX_TERMS", index_terms)
    monkeypatch.setattr(ranked_search, "HELD_SCORES", held)
    items = [(1, "New York, changed"), (2, "one"), (3, None), (4, "!?"), (5, "absent"), (6, "漢字 ka LO mi"), (7, texts[0])]
    table = spark.createDataFrame([(i, text, "x") for i, text in items], "item_id long, text string, rank string")
    got = ranked_search.search(table, docs.repartition(3), top=7).collect()
    assert sorted(tuple(r) for r in got) == sorted(_ranked([(i, t or "") for i, t in items], texts, 7))
    assert ranked_search.search(table, nothing).count() == ranked_search.search(table.limit(0), docs).count() == 0


def test_ranked_search_with_repeated_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b"), (1, "c")], "doc_id long, text string")
    items = spark.createDataFrame([("p", "a"), ("p", "b"), (None, "c")], "item_id string, text string")
    got = [(r.item_id, r.rank, r.doc_id) for r in ranked_search.search(items, docs).orderBy("item_id", "rank").collect()]
    assert got == [(None, 1, 1), ("p", 1, 3), ("p", 2, 3), ("p", 3, None)]


def _components(texts, words: int, percent: int):
    sets, label = [], list(range(len(texts)))
    for text in texts:
        found = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets.append({tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and other and 100 * len(one & other) >= percent * len(one | other) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return [(i, len(s), label[i]) for i, s in enumerate(sets)]


@pytest.mark.parametrize("words,percent,block,listed", [(4, 85, 256, 1 << 17), (4, 85, 2, 10), (5, 80, 3, 0), (1, 50, 4, 100)])
def test_jaccard_join_matches_brute_force(docs, texts, monkeypatch, words, percent, block, listed):
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", block)
    monkeypatch.setattr(jaccard_join, "LISTED", listed)
    got = jaccard_join.link_documents(docs, words, percent).collect()
    assert sorted(tuple(r) for r in got) == _components(texts, words, percent)


def test_only_ngrams_of_several_sets_are_stored(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(jaccard_join, "staged", lambda frame, name: stored.append(staged(frame, name)) or stored[-1])
    texts = [" ".join(f"w{i}x{k}" for k in range(200)) for i in range(20)] * 3
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = jaccard_join.link_documents(docs).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i % 20 for i in range(60)}
    assert max(frame.count() for frame in stored) == len(texts)


def test_jaccard_join_with_repeated_and_null_ids(spark, nothing):
    docs = spark.createDataFrame([(5, "a b c d e"), (5, "a b c d e"), (2, "A b c d e"), (None, "a b c d e"), (7, None)],
                                 "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in jaccard_join.link_documents(docs).collect())
    assert got == [("2", 1, 2), ("5", 1, 2), ("5", 1, 2), ("7", 0, 7), ("None", 1, None)]
    assert jaccard_join.link_documents(nothing).count() == 0


@pytest.mark.parametrize("key_rows,listed", [(8, 1 << 16), (8, 0)])
def test_near_copies_meet_behind_a_line_that_all_texts_share(spark, monkeypatch, key_rows, listed):
    from tidemark.llm import near_duplicates

    monkeypatch.setattr(near_duplicates, "KEY_ROWS", key_rows)
    monkeypatch.setattr(near_duplicates, "LISTED", listed)
    filed = []
    monkeypatch.setattr(near_duplicates, "staged", lambda frame, name: filed.append(staged(frame, name)) or filed[-1])
    draw = random.Random(5)
    line = " ".join(f"line{i}" for i in range(60))
    texts = []
    for i in range(400):
        own = [f"w{draw.randrange(10**9)}" for _ in range(40)]
        texts.append(f"{line} {' '.join(own)}")
        if i % 4 == 0:
            own[20] = "changed"
            texts.append(f"{line} {' '.join(own)}")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_duplicates.near_duplicates(docs).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == _components(texts, 5, 80)
    assert max(frame.count() for frame in filed) <= 40 * len(texts)
