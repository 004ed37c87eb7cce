"""URL rules, fill-in-the-middle and ranked search against plain recomputation, over rows made up for the test."""

import hashlib
import math
import re
from collections import Counter

from silverline.llm import infilling, ranked_search, url_rules

RULES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/en", "block"), ("org", "/fr/page", "allow"),
    ("example.com", "", "block"), ("Example.com", "", "allow"), ("b.example.com", "/x/", "allow"), ("", "/", "block"), ("de", "x", "block"),
]
URLS = [
    None, "", "example.net/en/", "http://", "http://net", "http://net/", "https://EXAMPLE.net/en/1?x=/fr/#y", "ftp://a.example.net/english", "http://a.example.net/EN/",
    "http://xnet/", "http://.net/", "http://net./", "http://w.org/fr/page.html", "http://w.org/fr/pag", "http://example.com?/x/", "http://b.example.com/x/y",
    "http://b.example.com/x", "http://u:p@example.com:80/", "a://b://net/", "http://é.net/é\n/" + "long/" * 3000, "http://" + "a." * 3000 + "net/q",
]


def fitting_rule(url):
    rest = (url or "").partition("://")[2]
    host = re.match("[^/?#]*", rest)[0].translate({i: i + 32 for i in range(65, 91)})
    path = re.match("[^?#]*", rest[len(host):])[0]
    fits = [
        (len(h + p), len(h), h.lower() + p, verdict) for h, p, verdict in RULES
        if h and p[:1] in ("", "/") and (f".{host}").endswith(f".{h.lower()}") and path.startswith(p)
    ]
    size, _, rule, _ = max(fits, default=(0, 0, None, None))
    return host, path, rule, max((f[3] for f in fits if f[2] == rule), default="allow")


def test_longest_url_rule_decides(spark):
    pages = spark.createDataFrame([(i % 15 or None, u, "x") for i, u in enumerate(URLS)], "page_id bigint, url string, host string")
    rules = url_rules.rules_of(spark, RULES)
    got = [tuple(r) for r in url_rules.judge(pages, rules).collect()]
    assert sorted(got, key=repr) == sorted(((i % 15 or None, *fitting_rule(u)) for i, u in enumerate(URLS)), key=repr)
    assert url_rules.judge(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in url_rules.judge(pages, rules.limit(0), default="block").collect()} == {"block"}


def rearranged(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    p, m, s = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or any(x in text for x in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text, text
    form, output = ("spm", f"<S>{s}<P>{p}<M>{m}") if h[3] % 100 < 20 else ("psm", f"<P>{p}<S>{s}<M>{m}")
    return doc_id, len(units), form, len(p), len(m), output, text


def test_middles_move_and_come_back(spark):
    odd = [None, "", "a", " ", "<", "<P", "<S><S", "x <M> y", "<S<P<M", "é", "naïve 漢字 𝒳y\r\n", "word " * 50_000, "ß" * 9999, "A1b2"]
    rows = [(i, t) for i, t in enumerate(odd * 12)] + [(None, "no id"), (3, "twice"), (3, "twice")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, form string").coalesce(2)
    moved = infilling.restore(infilling.rearrange(docs))
    got = sorted(moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "text").collect(), key=repr)
    assert [tuple(r) for r in sorted(got, key=lambda r: (str(r.doc_id), r.output))] == sorted((rearranged(i, t) for i, t in rows), key=lambda r: (str(r[0]), r[5]))
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert infilling.restore(infilling.rearrange(docs.limit(0))).count() == 0


def ranked(docs, queries, k):
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))

    counts = [(i, Counter(terms(t))) for i, t in docs]
    total, n_docs = sum(sum(c.values()) for _, c in counts), sum(bool(c) for _, c in counts)
    df = Counter(w for _, c in counts for w in c)
    asked = {}
    for q, text in queries:
        asked.setdefault(q, set()).update(terms(text))
    out = []
    for q, words in asked.items():
        scores = []
        for i, c in counts:
            m = 50 + 50 * sum(c.values()) * n_docs // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in words if c[w])
            if score > 0:
                scores.append((-score, i is None, i, score))
        out += [(q, rank, i, score) for rank, (_, _, i, score) in enumerate(sorted(scores)[:k], 1)]
    return out


def test_search_ranks_like_a_full_scan(spark):
    words = ["the", "of", "And", "naïve", "Éa", "x1", "rare", "漢字", "b", "c"]
    texts = [" ".join(words[(i * j + j * j) % (3 + i % 8)] for j in range(i % 23)) for i in range(400)]
    texts += [None, "", " .,! ", "rare-rare\trare", "the " * 30_000, "É é", "a_b"] + ["the same text"] * 40
    docs = [(i if i != 17 else None, t) for i, t in enumerate(texts)] + [(5, texts[5])]
    queries = [(1, "The rare, NAÏVE x1"), (2, "the of and b c éa Éa"), (3, None), (4, "nothing else"), (5, "same"), (5, "text x1"), (6, "the the"), (None, "rare b")]
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id bigint, text string, score int").repartition(3)
    asked = spark.createDataFrame(queries, "item_id bigint, text string")
    key = lambda r: (str(r[0]), r[1])
    for k in (5, 50):
        found = [tuple(r) for r in ranked_search.search(table, asked, k).collect()]
        assert sorted(found, key=key) == sorted(ranked(docs, queries, k), key=key)
    assert ranked_search.search(table.limit(0), asked).count() == 0
    assert ranked_search.search(table, asked.limit(0)).count() == 0


def test_search_in_small_shards_and_blocks(spark, monkeypatch):
    docs = [(i, " ".join(f"w{(i * j) % (j + 7)}" for j in range(1, 2 + i % 30))) for i in range(600)]
    queries = [(q, " ".join(f"w{(q + j) % 20}" for j in range(6))) for q in range(12)]
    monkeypatch.setattr(ranked_search, "BLOCK_CHARS", 100)
    table, asked = spark.createDataFrame(docs, "doc_id bigint, text string").coalesce(1), spark.createDataFrame(queries, "item_id bigint, text string")
    found = [tuple(r) for r in ranked_search.search(table, asked, 7).collect()]
    assert sorted(found) == sorted(ranked(docs, queries, 7))
