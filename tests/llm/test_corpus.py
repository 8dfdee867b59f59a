"""Text operators against brute force, exact round trips and planted cases.

All texts here are made up for the tests.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import (bpe, chat_format, code_search, components, language_id, licenses, mixing,
                          near_duplicates, quality_model, quality_rules, repeated_passages)
from tidemark.llm.staging import staged

WORD = re.compile(rb"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids string, score string, slot int"


def _prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(["ka", "lo", "mi", "é", "ru", "sa"]) for _ in range(draw.randrange(1, 5)))
                    + draw.choice(["", "", "", ",", ".", "\n"]) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    base, passage = _prose(1, 300), _prose(2, 60)
    edited = base.split(" ")
    edited[100] = "changed"
    return [base, None, "", "  \n ", base, " ".join(edited), base.upper().replace("É", "é"), passage,
            _prose(3, 80) + passage + _prose(4, 50), _prose(5, 40) + passage, "one", "two words", "x" * 450,
            "漢字かな" * 40, "<|endoftext|> don't 'STOP' </s>", _prose(6, 9_000), passage * 3]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "en", f"s{i % 3}" if i % 5 else None, 0, "old", "old", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, texts[0], None, "s1", None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_match_brute_force(docs, texts, nothing):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for start in range(len(raw) - 99):
            part = raw[start:start + 100]
            if part in seen:
                gone[start:start + 100] = b"\1" * 100
            seen.add(part)
        want[i] = (len(raw), sum(gone), bytes(b for b, out in zip(raw, gone) if not out))
    rows = repeated_passages.remove_repeats(docs).collect()
    got = {r.doc_id: (r.n_bytes, sum(s.end - s.start for s in r.spans), bytes(r.kept)) for r in rows}
    assert got.pop(None)[1] == 0 and got == want and len(rows) == len(texts) + 1
    assert {r.others.source for r in rows} == {"s0", "s1", "s2", None}
    assert repeated_passages.remove_repeats(nothing).count() == 0


def test_suffix_array_levels_find_every_repeat():
    import numpy as np

    draw = np.random.default_rng(3)
    arrays = [repeated_passages.Entries(
        draw.integers(0, 50, n).astype(np.uint64), draw.integers(0, 3, n).astype(np.uint32),
        np.full(n, 100 - i), np.arange(n, dtype=np.int32), np.zeros(n, np.uint8)).sort() for i, n in enumerate([40, 5, 90, 1, 30])]
    index, repeats = repeated_passages.merge_scan(arrays)
    places = sorted((h, b, d, s) for a in arrays for h, b, d, s in zip(*a[:4]))
    first = {}
    for head, body, doc, start in places:
        first.setdefault((head, body), (doc, start))
    assert dict(zip(zip(index.head, index.body), zip(index.doc, index.start))) == first
    assert sum(len(r.head) for r in repeats) == len(places) - len(first)


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates_match_brute_force(docs, texts, nothing, words):
    sets = []
    for text in texts:
        found = WORD.findall((text or "").encode().lower())
        sets.append({tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set())
    label = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    label[i] = min(label[i], label[j])
    rows = near_duplicates.near_duplicates(docs, words).collect()
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows}
    assert got.pop(None)[1:] == (None, True)
    assert got == {i: (len(s), label[i], label[i] == i) for i, s in enumerate(sets)}
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 4)
    base = _prose(9, 200).split()
    rows = []
    for i in range(40):
        words = list(base)
        for place in range(i % 9):
            words[place * 20 + i % 7] = f"edit{i}"
        rows.append((i, " ".join(words)))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2)
    sets = [set(zip(t.split(), t.split()[1:])) for _, t in rows]
    links = [(i, j) for i in range(40) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    label = list(range(40))
    for _ in range(40):
        for i, j in links:
            label[i] = label[j] = min(label[i], label[j])
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(label))


def test_links_of_a_large_group_grow_with_its_size(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_ROWS", 4)
    base = _prose(9, 200).split()
    rows = [(i, " ".join([*base, f"edit{i}"])) for i in range(160)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = docs.select("doc_id", F.lit(200).cast("long").alias("n_shingles"), F.lit(0).cast("long").alias("component"))
    links = near_duplicates.confirmed_links(docs, groups, 2, 80)
    assert links.count() < 3 * len(rows)
    assert {r.node: r.component for r in components.connected_components(links).collect()} == {i: 0 for i in range(1, 160)}


def test_copies_meet_under_a_key_led_by_another_text(spark):
    """Sets 10 and 11 are alike; under each key that they share, an unlike set has a smaller id."""
    size, part = near_duplicates.CHUNKS * near_duplicates.CHUNK_VALUES, near_duplicates.CHUNK_VALUES
    alike = list(range(size))
    rows = [(10, alike), (11, [*alike[:-1], -1])]
    for chunk in range(near_duplicates.CHUNKS):
        own = [-1000 * (chunk + 1) - i for i in range(size)]
        own[chunk * part:(chunk + 1) * part] = alike[chunk * part:(chunk + 1) * part]
        rows.append((chunk, own))
    groups = near_duplicates.similar_groups(spark.createDataFrame(rows, "doc_id long, signature array<int>"))
    assert [tuple(r) for r in groups.collect()] == [(11, 10)]


@pytest.mark.parametrize("key_rows", [near_duplicates.KEY_ROWS, 1])
def test_copies_that_share_one_chunk_meet_behind_other_texts(spark, monkeypatch, key_rows):
    """Sets 10 and 11 differ in two values of each chunk but the first, where unlike sets lead."""
    monkeypatch.setattr(near_duplicates, "KEY_ROWS", key_rows)
    size, part = near_duplicates.CHUNKS * near_duplicates.CHUNK_VALUES, near_duplicates.CHUNK_VALUES
    alike = list(range(size))
    changed = [-1 if i >= part and i % part < 2 else i for i in alike]
    unlike = [[*alike[:part], *(-1000 * n - i for i in range(size - part))] for n in (1, 2, 3)]
    half = [*alike[:size // 2], *unlike[0][size // 2:]]
    rows = [*enumerate(unlike), (3, [*half[:-1], -5]), (10, alike), (11, changed)]
    groups = near_duplicates.similar_groups(spark.createDataFrame(rows, "doc_id long, signature array<int>"))
    found = {r.node: r.component for r in groups.collect()}
    assert found[11] == found.get(10, 10)


def test_a_large_key_with_few_strays_takes_rows_in_proportion(spark, monkeypatch):
    """A few unlike sets under the key of many copies meet all of them, and copies do not meet each other."""
    monkeypatch.setattr(near_duplicates, "KEY_ROWS", 16)
    rows = [(7, i, 0 if i > 3 else i) for i in range(1, 401)]
    met = spark.createDataFrame(rows, "key long, doc_id long, component long")
    groups = met.where("component = 0").select(F.col("doc_id").alias("node"), "component")
    found = near_duplicates.meetings(near_duplicates.strays(met, groups)).collect()
    assert len(found) < 2 * len(rows)
    blocks = {}
    for r in found:
        blocks.setdefault(r.doc_id, set()).add((r.p, r.q))
    assert all(blocks[stray] & blocks[i] for stray in (1, 2, 3) for i in range(1, 401))


def test_settled_links_are_not_walked_again(spark, monkeypatch):
    stages = []
    monkeypatch.setattr(components, "staged", lambda frame, name: stages.append(name) or frame.localCheckpoint())
    links = spark.createDataFrame([(i, 1) for i in range(2, 9)], "a long, b long")
    assert {r.node: r.component for r in components.connected_components(links).collect()} == {i: 1 for i in range(2, 9)}
    assert len(stages) == 1


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 90), (100, 90)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    assert found == {i: 1 for i in range(2, 61)} | {100: 90}


def test_encoding_equals_the_tokenizer(docs, texts, nothing):
    from tokenizers import Tokenizer

    path = bpe.tokenizer_path()
    plain = Tokenizer.from_file(path)
    coded = bpe.encode_texts(docs.where("doc_id is not null"), path, decoded="decoded", piece_chars=700)
    for row in coded.collect():
        want = plain.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == want and row.decoded == plain.decode(want, skip_special_tokens=False)
    assert bpe.encode_texts(nothing, path).count() == 0


def test_capitals_with_separate_accents_encode_as_by_the_tokenizer():
    from tokenizers import Tokenizer

    path = bpe.tokenizer_path()
    for text in ("J\u030cak j\u030cak Jak", "H\u0331 T\u0308 W\u030a Y\u030a", "J\u1dca\u030c E\u0301TE\u0301 ÉTÉ été"):
        want = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
        assert bpe.Encoder.load(path).encode(text).tolist() == want


def test_mix_stays_within_a_block_of_the_exact_weights(spark):
    """Also after many thousand blocks, and for a source of a very small weight."""
    weights = {"a": 5, "b": 3, "c": 1, "d": 0.0012}
    total, slots = sum(weights.values()), 60_000
    rows = spark.range(slots).select(F.col("id").alias("doc_id"), F.explode(F.array(*map(F.lit, weights))).alias("source"))
    mixed = mixing.mix_sources(rows, weights, block_rows=1).where(F.col("slot") < slots).select("source", "slot", "place")
    placed = dict.fromkeys(weights, 0)
    for slot, row in enumerate(mixed.collect()):
        assert (row.slot, row.place) == (slot, placed[row.source])
        placed[row.source] += 1
        assert all(abs(placed[x] - weights[x] * (slot + 1) / total) < 1 for x in weights)
    assert sum(placed.values()) == slots


def test_no_source_is_a_block_from_its_share():
    """At every slot of a cycle, for up to 60 sources, after which all are exactly at their shares."""
    draw = random.Random(4)
    for size in range(1, 61):
        blocks = mixing.cycle_blocks({i: draw.choice([1, 7, 60, 997]) * draw.randint(1, 9) for i in range(size)})
        total, slots = sum(blocks.values()), mixing.cycle_slots(blocks)
        assert sorted(slot for own in slots.values() for slot in own) == list(range(total))
        for name, own in slots.items():
            for block, slot in enumerate(own.tolist()):  # just before and just after the block is placed
                assert block * total - blocks[name] * slot > -total and (block + 1) * total - blocks[name] * (slot + 1) < total


def test_weights_count_as_written():
    assert mixing.cycle_blocks({0: 0.1, 1: 0.2, 2: 0.7}) == {0: 1, 1: 2, 2: 7}
    rounded = mixing.cycle_blocks({0: 1e-9, 1: 3.14159265358979, 2: 1})
    assert rounded[0] == 1 and abs(rounded[1] / rounded[2] - 3.14159265358979) < 1e-4


@pytest.mark.parametrize("weights", [None, {"big": 3, "mid": 2}])
def test_small_sources_share_a_place_in_the_mix(spark, monkeypatch, weights):
    monkeypatch.setattr(mixing, "OWN_SOURCES", 2)
    name = F.when(F.col("id") < 400, "big").when(F.col("id") < 700, "mid").when(
        F.col("id") < 990, (F.col("id") % 40).cast("string"))
    rows = spark.range(1000).select(F.col("id").alias("doc_id"), name.alias("source"))
    mixed = mixing.mix_sources(rows, weights, block_rows=1).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(1000)) and len({r.slot for r in mixed}) == 1000


def test_mixing_keeps_every_row(docs, nothing):
    mixed = mixing.mix_sources(docs.unionByName(docs), {"s0": 2, "s1": 1}, block_rows=1)
    assert mixed.drop("slot", "place").exceptAll(docs.unionByName(docs).drop("slot")).count() == 0
    assert mixed.count() == 2 * docs.count() and mixed.groupBy("source", "place").count().where("count > 1").count() == 0
    assert mixing.mix_sources(nothing).count() == 0


def test_language_of_held_out_texts(spark, sf001, docs, nothing):
    found = language_id.document_languages(spark, sf001).join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out")
    right, total = found.select(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right >= 0.97 * total > 0
    model = language_id.train(docs)
    rows = {r.doc_id: (r.lang_pred, r.score) for r in language_id.predict(docs, model).collect()}
    assert rows[1] == rows[2] == rows[3] == ("und", 0) and rows[0][0] == "en"
    assert language_id.train(nothing) is None and language_id.predict(docs, None).count() == docs.count()


def test_languages_of_one_script_are_told_apart(spark):
    """Short made-up texts of common Russian and Ukrainian words, in capitals half of the time."""
    words = {"ru": "и в не на что он как это по но из у за так же от был она ещё мы только себя когда уже для вот кто",
             "uk": "і в не на що він як це по але із у за так же від був вона ще ми тільки себе коли вже для ось хто"}
    draw = random.Random(8)
    rows = [(i, " ".join(draw.choices(words[lang].split(), k=25)), lang) for i in range(200) for lang in words]
    rows = [(i, text.upper() if i % 2 else text, lang) for i, text, lang in rows]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("has_letter", F.lit(7))
    found = language_id.predict(table.where("doc_id >= 150"), language_id.train(table.where("doc_id < 150"))).collect()
    assert len(found) == 100 and sum(r.lang == r.lang_pred for r in found) >= 97 and {r.has_letter for r in found} == {7}


def test_characters_of_every_length():
    text = "aZ é Я ж न 語 \U0001f600 𞤀"
    codes, starts = language_id.characters(np.frombuffer(text.encode(), np.uint8))
    assert codes.tolist() == [ord(c.lower() if ord(c) < 1 << 16 else c) for c in text]
    assert starts.tolist() == [len(text[:i].encode()) for i in range(len(text))]


def test_quality_of_held_out_texts(spark, sf001, docs, nothing):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = quality_model.document_quality(spark, sf001).join(labels, "doc_id").where("held_out")
    right, total = found.select(F.sum((F.col("quality") == F.col("predicted")).cast("int")), F.count("*")).first()
    assert right >= 0.95 * total > 0
    model = quality_model.train(nothing, labels.limit(0))
    assert {r.score for r in quality_model.score(docs, model).collect()} == {0.5}


def test_rules_count_and_judge(spark, docs, texts, nothing, sf001):
    rows = {r.doc_id: r for r in quality_rules.filter_documents(docs).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert (rows[i].n_words, rows[i].word_chars) == (len(words), sum(map(len, words)))
        assert rows[i].n_dup_lines == len(lines) - len(set(lines))
    assert not rows[1].kept and rows[1].base_failed
    assert quality_rules.filter_documents(nothing).count() == 0
    judged = quality_rules.document_verdicts(spark, sf001).join(
        spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("not base_failed")
    right, total = judged.select(F.sum((F.col("kept") == (F.col("quality") == 1)).cast("int")), F.count("*")).first()
    assert right >= 0.97 * total > 0


def test_code_search_equals_brute_force(spark):
    draw = random.Random(5)
    vectors = [(i, [draw.uniform(-1, 1) for _ in range(32)]) for i in range(150)]
    vectors += [(200, vectors[0][1]), (201, None), (None, vectors[0][1]), (3, vectors[3][1])]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    found = code_search.search_codes(frame, frame.where("vec_id % 100 = 0"), 5).orderBy("query_id", "rank").collect()
    signs = {i: [x > 0 for x in v] for i, v in vectors if i is not None and v}
    for query in (0, 100, 200):
        want = sorted((sum(a != b for a, b in zip(signs[query], code)), i) for i, code in signs.items() if i != query)
        assert [(r.distance, r.neighbour_id) for r in found if r.query_id == query] == want[:5]
    assert code_search.search_codes(frame.limit(0), frame.limit(0)).count() == 0


def test_licences_by_ordered_sentences(spark, docs):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
           "documentation files (the \"Software\"), to deal\nin the Software without restriction, including without limitation "
           "the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and to "
           "permit persons to whom the Software is\nfurnished to do so, subject to the following conditions:\n\n")
    notice = "The above copyright notice and this permission notice shall be included in all\ncopies or substantial portions of the Software.\n\n"
    rest = ("THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
            "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.")
    rows = [(1, mit + notice + rest), (2, rest + " " + mit + notice), (3, "Hello.\nReleased under the MIT License."),
            (4, "Some other licence applies."), (5, None)]
    found = {r.doc_id: (r.licenses, r.n_unknown) for r in
             licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: (["MIT"], 0), 2: ([], 0), 3: (["MIT"], 0), 4: ([], 1), 5: ([], 0)}
    assert licenses.scan_licenses(docs).count() == docs.count()


def test_licence_texts_as_wrapped_in_files(spark):
    """The official wording, with its own line breaks, plain and as comments."""
    mit = """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
    gpl3 = """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.
"""
    gpl2 = gpl3.replace("software:", "software;").replace("version 3", "version 2")
    apache = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at
"""
    agpl = gpl3.replace("GNU General", "GNU Affero General")
    lgpl3 = gpl3.replace("program", "library").replace("GNU General", "GNU Lesser General")
    lgpl2 = lgpl3.replace("software:", "software;").replace("Foundation,", "Foundation;").replace("version 3", "version 2.1")
    mpl = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
    isc = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES
"""
    bsd2 = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
    bsd3 = bsd2 + """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
    unlicense = """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or
distribute this software, either in source code form or as a compiled
binary, for any purpose, commercial or non-commercial, and by any
means.
"""
    cc0 = """To the extent possible under law, the author(s) have dedicated all copyright
and related and neighboring rights to this software to the public domain
worldwide. This software is distributed without any warranty.
"""
    texts = {"MIT": mit, "AGPL-3.0-or-later": agpl, "LGPL-3.0-or-later": lgpl3, "LGPL-2.1-or-later": lgpl2, "MPL-2.0": mpl,
             "ISC": isc, "BSD-2-Clause": bsd2, "BSD-3-Clause": bsd3, "Unlicense": unlicense, "CC0-1.0": cc0, "GPL-3.0-or-later": gpl3, "GPL-2.0-or-later": gpl2, "Apache-2.0": apache,
             "0BSD": isc.replace(", provided that the above\ncopyright notice and this permission notice appear in all copies", "")}
    rows = [(name, before + text.replace("\n", "\n" + before)) for name, text in texts.items() for before in ("", " * ", "# ", "// ")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "name string, text string")).collect()
    assert [(r.name, r.licenses) for r in found] == [(name, [name]) for name, _ in rows]


def test_chats_round_trip(spark):
    marks = [m for before, after, _ in chat_format.TEMPLATE.values() for m in (before, after)] + list(chat_format.OTHER)
    draw = random.Random(8)
    rows = []
    for chat in range(60):
        for turn in range(draw.randrange(1, 6)):
            text = "".join(draw.choice([*marks, "\\", "<", "[", " ", "\n", "hi", "é", "$1"]) for _ in range(draw.randrange(12)))
            rows.append((chat, turn, draw.choice(["user", "assistant", "system", "tool", None, "<</ROLE>>"]), text or None))
    rows += [(99, 0, "user", "q"), (99, 1, "assistant", "a"), (98, 0, "assistant", "a")]
    chats = chat_format.format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    found = {r.conv_id: r for r in chats.select("*", chat_format.read_turns(F.col("text")).alias("turns")).collect()}
    for chat, row in found.items():
        want = [(role or "", text or "") for c, _, role, text in rows if c == chat]
        assert [(t.role, t.text) for t in row.turns] == want
    assert found[99].valid and not found[98].valid
    assert [s.text for s in found[99].segments if s.loss] == ["a"]


def test_pipeline_stages_hand_on_documents(spark, sf0001):
    source = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = source
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, kept, sf0001)
        assert after.columns == source.columns and 0 < after.count() <= kept.count()
        kept = after
    assert corpus_pipeline.run(spark, sf0001).count() == kept.count()


def test_tokens_keep_the_order_of_the_mix(spark, docs, sf0001):
    source = spark.read.parquet(f"{sf0001}/documents.parquet")
    mixed = staged(corpus_pipeline.mix(spark, source, sf0001), "mixed")
    want = [r.doc_id for r in mixing.mix_sources(source).select("doc_id").collect()]
    tokens = corpus_pipeline.tokenize(spark, mixed, sf0001)
    assert [r.doc_id for r in tokens.orderBy("position").select("doc_id").collect()] == want
    assert corpus_pipeline.tokenize(spark, docs, sf0001).count() == docs.count()
