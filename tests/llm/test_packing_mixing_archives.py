"""Packing, mixing and archives: round trips and plain recomputation, over texts made up for the test."""

import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from silverline.llm import licences, mixing, packing, warc

TEXTS = [None, "", "  ", "Hello, World! it's 3.5", "naïve café İstanbul Σας", "a.b,c!'s don't", "<|endoftext|> x<|startoftext|>y <|ENDOFTEXT|> Z.", "a<|b", "e\u0301a\u00a0b \u0301", "word " * 700, "Übung é " * 50]


def test_pieces_give_back_every_token(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, length int").coalesce(1)
    assert packing.pack(docs.limit(0)).count() == 0
    twice = packing.pack(docs.where("doc_id = 3").union(docs.where("doc_id IN (3)"))).collect()
    assert len({(r.sequence_id, r.offset) for r in twice}) == 2 == len(twice) and len({bytes(r.ids) for r in twice}) == 1
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rows = packing.pack(docs, length=128).orderBy("doc_id", "piece").collect()
    ids, places = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.start == len(ids[r.doc_id])
        ids[r.doc_id] += np.frombuffer(bytes(r.ids), "<u4").tolist()
        places[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(TEXTS):
        assert ids[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 128
    total = sum(map(len, ids.values()))
    assert len(places) <= total // 128 + 2


def test_best_fit_takes_the_tightest_open_sequence():
    sequence, offset = packing.best_fit(np.array([6, 7, 3, 4, 10]), 10)
    assert sequence[0] == sequence[3] and sequence[1] == sequence[2] and sequence[4] not in (sequence[0], sequence[1])
    assert offset.tolist() == [0, 0, 7, 6, 0]


def test_best_fit_against_a_search_of_all_sequences():
    random = np.random.default_rng(3)
    for limit, n in [(1, 5), (16, 300), (50, 400), (2048, 300)]:
        lengths = random.integers(1, limit + 1, n)
        free, expected = [], []
        for length in sorted(lengths.tolist(), reverse=True):
            fitting = [f for f in free if f >= length]
            if fitting:
                free.remove(min(fitting))
            free.append((min(fitting) if fitting else limit) - length)
        sequence, offset = packing.best_fit(lengths, limit)
        filled = np.bincount(sequence, lengths)
        assert sorted(limit - filled) == sorted(free)
        for i in np.unique(sequence):
            inside = np.argsort(offset[sequence == i])
            sizes = lengths[sequence == i][inside]
            assert (offset[sequence == i][inside] == np.cumsum(sizes) - sizes).all()


def test_words_are_forgotten_and_learned_again(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    texts = pa.array([f"w{i} naïve{i % 7} x" for i in range(200)])
    expected = packing.WordTokenizer(definition)(texts)
    monkeypatch.setattr(packing, "REMEMBERED_BYTES", 100)
    monkeypatch.setattr(packing, "ENCODED", 7)
    forgetful = packing.WordTokenizer(definition)
    for _ in range(2):
        ids, starts = forgetful(texts)
        assert (ids == expected[0]).all() and (starts == expected[1]).all()


def test_sources_come_near_their_targets(spark):
    rows = [(i, "w " * (i % 7), f"s{i % 3}") for i in range(3000)] + [(5000, "a b", None), (5001, None, "empty")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows)
    sources = {s: (size, target) for s, size, target in {(r.source, r.source_size, r.target) for r in got}}
    total = sum(size for size, _ in sources.values())
    assert abs(sum(t for _, t in sources.values()) - 1.5 * total) < 1e-6 * total
    for source, (size, target) in sources.items():
        taken = sum(r.size * r.copies for r in got if r.source == source)
        assert abs(taken - target) <= 6 and target <= 2 * size
    assert sorted(mixing.mix(docs).collect(), key=repr) == sorted(got, key=repr)
    assert mixing.mix(docs.limit(0)).count() == 0
    assert mixing.mixed(docs).columns == docs.columns


def test_archives_give_back_every_page(spark, scratch):
    page = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 20
    pages = [(4, "http://a/\r\nX: y", page), (2, None, page), (3, "http://b", "short"), (5, "http://c", "short"), (6, "http://d", None), (7, "u", page + " ")]
    path = scratch("warc")
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), path)
    got = {int(r.record_id): r for r in warc.read_archives(spark, path).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {2: None, 3: None, 4: "2", 5: None, 6: None, 7: None}
    for i, _, html in pages:
        assert got[i].payload == (None if i == 4 else html or "")
        assert got[i].payload_bytes == len((html or "").encode())
    assert got[4].payload_digest == got[2].payload_digest and got[4].record_type == "revisit"


def test_archives_of_pages_with_null_and_repeated_ids(spark, scratch):
    a, b = "payload a " * 20, "payload b " * 20
    pages = [(1, "u", a, "x"), (2, "u", a, "x"), (2, "u", b, "x"), (None, "u", a, "x"), (None, None, None, None), (3, "v", b, "x"), (3, "v", b, "x")]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string, payload string")
    for compression in ("gzip", "none"):
        path = scratch("warc")
        warc.write_archives(table, path, compression=compression)
        got = Counter((r.record_id, r.record_type, r.refers_to, r.payload) for r in warc.read_archives(spark, path).collect())
        assert got == Counter({
            ("1", "response", None, a): 1, ("2", "revisit", "1", None): 1, ("2", "response", None, b): 1, (None, "response", None, a): 1,
            (None, "response", None, ""): 1, ("3", "revisit", "2", None): 2,
        })
    assert spark.read.text(path).where("value LIKE '%warcinfo%'").count() == 1
    path = scratch("warc")
    warc.write_archives(table.limit(0), path)
    assert warc.read_archives(spark, path).count() == 0


def test_licence_notices(spark):
    filler = "lorem ipsum dolor " * 200
    texts = [
        (1, f"{filler} Licensed under the Apache License, Version 2.0. {filler}", "Apache-2.0"),
        (2, "This is under the GNU General Public License, version 2.", "GPL-2.0"),
        (3, "Released under the MIT\nLicense", "MIT"),
        (4, "a licence to the public, version 3", None),
        (5, None, None),
        (6, "", None),
    ]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, licence string")
    assert {(r.doc_id, r.licence) for r in licences.scan(docs).collect()} == {(1, "Apache-2.0"), (2, "GPL-2.0"), (3, "MIT")}


def test_licence_headers_and_full_texts(spark):
    header = "you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by\n# the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    texts = [(header.format(kind, version), name) for kind, version, name in [
        ("", "3", "GPL-3.0"), ("", "2", "GPL-2.0"), ("Lesser ", "2.1", "LGPL-2.1"), ("Lesser ", "3", "LGPL-3.0"), ("Affero ", "3", "AGPL-3.0"),
    ]]
    texts.append(("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"))
    full = dict(licences.NOTICES[len(licences.ANNOUNCEMENTS):])
    # Without their first lines, which name them, and without their ends.
    texts += [(" ".join(full[name].split()[40 : -len(full[name].split()) // 10]), name) for name in ("GPL-2.0", "GPL-3.0", "AGPL-3.0", "LGPL-2.1", "Apache-2.0")]
    docs = spark.createDataFrame([(i, f"lorem ipsum {text} dolor sit") for i, (text, _) in enumerate(texts)], "doc_id bigint, text string")
    named = {(i, "GPL-2.0") for i, (text, name) in enumerate(texts) if name == "LGPL-2.1" and "General Public License, version 2," in text}
    assert {(r.doc_id, r.licence) for r in licences.scan(docs).collect()} == {(i, name) for i, (_, name) in enumerate(texts)} | named
