"""Exact and near duplicates against brute force, over texts made up for the test."""

import hashlib
import random
import re

import corpus_pipeline
from silverline.llm import components, exact_dedup, language, near_dedup

SCHEMA = "doc_id bigint, text string, id string, digest int"  # the last two names also occur inside the operators


def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], SCHEMA)


def test_first_of_each_text_stays(spark, scratch):
    texts = [(5, "a  b"), (3, "a\tb"), (9, "a b"), (4, None), (7, ""), (1, "A b"), (8, "é" * 50_000)]
    index = exact_dedup.DigestIndex(spark, scratch("digests"), buckets=2)
    got = {r.doc_id: r for r in index.add(docs(spark, texts)).collect()}
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts}
    for i, text in plain.items():
        group = [j for j in plain if plain[j] == text]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (min(group), len(group), i == min(group))
        assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    later = {r.doc_id: r for r in index.add(docs(spark, [(0, "a b"), (2, "new")])).collect()}
    assert (later[0].keep_id, later[0].kept, later[2].kept) == (3, False, True)
    assert index.entries().count() == 5
    assert {r.doc_id for r in index.add(docs(spark, texts)).where("kept").collect()} == {1, 3, 4, 8}, "adding a batch again"


def test_batches_in_order_decide_like_one(spark, scratch):
    rows = [(i * 7 % 101, f"text {i % 13} {' ' * (i % 3)}") for i in range(101)] + [(None, "text 1 "), (None, "only"), (3, "text 21 "), (3, "text 21 ")]
    path = scratch("digests")
    once = exact_dedup.DigestIndex(spark, scratch("digests")).add(docs(spark, rows)).collect()
    index = exact_dedup.DigestIndex(spark, path)
    assert sorted(index.add_in_order(docs(spark, rows)).collect(), key=repr) == sorted(once, key=repr)
    again = exact_dedup.DigestIndex(spark, path)
    assert again.buckets == index.buckets and again.entries().count() == len({r.text_sha256 for r in once})
    assert exact_dedup.DigestIndex(spark, scratch("digests")).add_in_order(docs(spark, [])).count() == 0


def test_repeated_rows_and_empty_table(spark, scratch):
    index = exact_dedup.DigestIndex(spark, scratch("digests"), buckets=2)
    assert index.add(docs(spark, [])).count() == 0
    assert index.add(docs(spark, [(1, "x"), (1, "x"), (None, "x")])).where("kept").count() == 1


def test_components(spark):
    links = [(i, i + 1) for i in range(20)] + [(40, 30), (30, 35), (50, 50)]
    got = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**dict.fromkeys(range(21), 0), **dict.fromkeys((30, 35, 40), 30)}


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghij", k=5))
    texts = []
    for _ in range(12):  # groups whose members differ more and more
        base = [word() for _ in range(80)]
        for edits in (0, 0, 1, 1, 2, 3, 5, 8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(80)] = word()
            texts.append(" ".join(copy))
    texts += ["one two", "One  two", "one three", "", None]
    template, passages = [word() for _ in range(150)], [[word() for _ in range(12)] for _ in range(6)]
    for _ in range(40):  # share most of their words, some of them enough
        texts.append(" ".join(sum((p for p in passages if rng.random() < 0.5), list(template)) + [word() for _ in range(rng.choice((0, 9, 25)))]))
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(docs(spark, enumerate(texts))).collect()}
    split = [(t or "").lower().split() for t in texts]
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} or {tuple(w)} for w in split]
    classes = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                old, new = max(classes[i], classes[j]), min(classes[i], classes[j])
                classes = [new if c == old else c for c in classes]
    assert got == dict(enumerate(classes))
    assert near_dedup.near_duplicates(docs(spark, [])).count() == 0


def test_texts_of_one_template_are_not_compared_in_pairs(spark, monkeypatch):
    compared, compare = [], near_dedup._compared
    monkeypatch.setattr(near_dedup, "_compared", lambda pairs, *rest: compared.append(pairs.count()) or compare(pairs, *rest))
    template = " ".join(f"t{i}" for i in range(300))
    for n in (200, 400):
        texts = [(i, f"{template} " + " ".join(f"w{i}x{j}" for j in range(60))) for i in range(n)]
        assert near_dedup.near_duplicates(docs(spark, texts)).select("class_id").distinct().count() == n
    assert sum(compared[2:]) < 3 * sum(compared[:2]) < 30 * 400


def test_pairs_at_the_threshold(spark):
    words = [f"w{i}" for i in range(129)]  # 125 shingles, of which the shorter text holds 100
    got = near_dedup.near_duplicates(docs(spark, [(1, " ".join(words[:104])), (2, " ".join(words))])).collect()
    assert {(r.doc_id, r.class_id) for r in got} == {(1, 1), (2, 1)}


def test_copies_that_repeat_a_passage(spark):
    texts = []
    for i in range(12):
        words = [f"w{i}x{n}" for n in range(300)]
        texts += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words + words[-60:] * 200))]
    got = near_dedup.near_duplicates(docs(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i - i % 2 for i, _ in texts}


def test_classes_of_rows_without_ids(spark):
    one, other, last = ("a b c d e f", "g h i j k l", "m n o p q r")
    rows = [(None, one), (5, one), (7, one), (None, other), (None, other), (None, last)]
    got = [(r.doc_id, r.class_id, r.class_size) for r in near_dedup.near_duplicates(docs(spark, rows)).collect()]
    assert {x for x in got if x[1] == 5} == {(None, 5, 3), (5, 5, 3), (7, 5, 3)}
    unnamed = [x for x in got if x[1] != 5]
    assert len(got) == 6 and len({x[1] for x in unnamed}) == 2 and sorted(x[2] for x in unnamed) == [1, 2, 2]


def test_stages_keep_exactly_the_chosen_rows(spark):
    texts = ["a b c d e f", "a b c d e f", "A b c d e f", "g h i j k l", "m n o p q r", "m n o p q r", "s t u v w x"]
    rows = [(i, t, "s", "en") for i, t in zip([1, 1, 2, 3, None, None, None], texts, strict=True)]
    loaded = spark.createDataFrame(rows, "doc_id bigint, text string, source string, lang string")
    exact = corpus_pipeline.distinct_texts(spark, loaded, "")
    assert sorted(r.text for r in exact.collect()) == sorted(set(texts))
    near = corpus_pipeline.one_of_near_duplicates(spark, loaded, "")
    assert sorted(r.text for r in near.collect()) == sorted(set(texts) - {"A b c d e f"})
    assert near.columns == loaded.columns
    odd = loaded.unionByName(spark.createDataFrame([(None, "123", "s", "en"), (3, "4", "s", "en")], loaded.schema))
    assert language.identified(odd, language.learn(loaded)).count() == len(rows)
    assert corpus_pipeline.weighted_sources(spark, loaded, "").where("doc_id IS NULL").count() >= 3
