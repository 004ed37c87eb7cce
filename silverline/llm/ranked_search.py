"""The best documents for each of many queries, by the words they share.

Rare words count more than common ones, repeats count less and less, and long
documents need more of them.  All arithmetic is in integers, so scores are the
same wherever they are computed.

Documents are searched in shards, each with posting lists in order of impact.
A query reads its lists from the top (no random access, NRA).  What it has read
gives every document a lower bound, and what is still ahead in the lists an
upper bound.  It stops once no document outside the best can catch up and all
bounds of those inside have met.  The best of the shards are the best of all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverline.llm.frames import map_arrow, saved
from silverline.llm.words import slices

#: What stands between terms: every ASCII character that is neither a letter nor a digit.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Postings and documents of a shard.
SHARD_POSTINGS, SHARD_DOCS = 4 << 20, 1 << 16
#: Characters of query texts that are answered in one pass over the documents.
BLOCK_CHARS = 4_000_000
#: More than any impact: impacts stay below 1,000,000 times the largest weight.
TOP = 1 << 36


def terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts in a row, A to Z in lower case, and how many each text has."""
    apart = pc.replace_substring_regex(pc.fill_null(texts, "").cast(pa.large_string()), BETWEEN, " ")
    parts = pc.ascii_split_whitespace(pc.ascii_lower(apart))
    flat = parts.flatten()
    filled = pc.not_equal(flat, "")  # a separator at an end leaves an empty part
    before = np.concatenate([[0], np.cumsum(np.asarray(filled, dtype=np.int64))])
    starts = np.asarray(parts.offsets, dtype=np.int64)
    return flat.filter(filled), np.diff(before[starts - starts[0]])


def _counted(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """doc, n (its terms) and the places in ``vocabulary`` of those it holds, with how often."""

    def run(batches):
        for rows in slices(batches):
            words, n = terms(rows.column("text"))
            coded = words.dictionary_encode()
            place = np.asarray(pc.fill_null(pc.index_in(coded.dictionary, vocabulary), -1), dtype=np.int64)[np.asarray(coded.indices)]
            doc = np.repeat(np.arange(len(n)), n)[place >= 0]
            pairs, times = np.unique(doc * len(vocabulary) + place[place >= 0], return_counts=True)
            offsets = pa.array(np.searchsorted(pairs, np.arange(len(n) + 1) * len(vocabulary)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (pairs % max(1, len(vocabulary)), times)]
            yield pa.RecordBatch.from_arrays([rows.column("doc"), pa.array(n), *lists], ["doc", "n", "terms", "times"])

    return map_arrow(docs, run, "doc bigint, n bigint, terms array<int>, times array<int>")


@dataclass
class Shard:
    """Posting lists of some documents: ``keys`` rises by term and falls by impact within a term."""

    docs: int
    keys: np.ndarray
    doc: np.ndarray

    @classmethod
    def of(cls, docs: int, term: np.ndarray, doc: np.ndarray, impact: np.ndarray) -> Shard:
        keys = term * TOP + (TOP - 1 - impact)
        order = np.argsort(keys, kind="stable")
        return cls(docs, keys[order], doc[order])

    def impact(self, place: np.ndarray) -> np.ndarray:
        return TOP - 1 - self.keys[place] % TOP


def _ranges(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places from each start to its stop, and the number of the range each belongs to."""
    n = stops - starts
    which = np.repeat(np.arange(len(n)), n)
    return np.arange(len(which)) + (starts - np.cumsum(n) + n)[which], which


def best(shard: Shard, query: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The documents of a shard that can be among the ``k`` best, and their final scores.

    These are all with a score of at least ``least`` that fewer than ``k``
    others exceed, so documents that tie for the last place are all returned.
    """
    read, ends = np.searchsorted(shard.keys, query * TOP), np.searchsorted(shard.keys, (query + 1) * TOP)
    lower, alive = np.zeros(shard.docs, np.int64), np.ones(shard.docs, bool)
    seen_doc, seen_list = [], []
    while True:
        # The impact that each list would give next is the most that an unseen document can get from it.
        ahead = np.where(read < ends, shard.impact(np.minimum(read, len(shard.keys) - 1)), 0)
        missed = np.full(shard.docs, ahead.sum())
        if seen_doc:
            np.subtract.at(missed, np.concatenate(seen_doc), ahead[np.concatenate(seen_list)])
        if shard.docs > k:
            least = max(least, int(np.partition(lower, shard.docs - k)[shard.docs - k]))
        alive &= lower + missed >= least
        if not missed[alive].any():
            found = np.flatnonzero(alive)
            return found, lower[found]
        # All postings down to half of the greatest impact ahead.
        level = int(ahead.max()) // 2
        stops = np.minimum(np.searchsorted(shard.keys, query * TOP + (TOP - 1 - level), side="right"), ends)
        place, which = _ranges(read, stops)
        wanted = alive[shard.doc[place]]
        place, which = place[wanted], which[wanted]
        np.add.at(lower, shard.doc[place], shard.impact(place))
        seen_doc.append(shard.doc[place])
        seen_list.append(which)
        read = stops


def _shards(batches) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, m, and document, term and count of each posting, for bounded numbers of documents."""
    held, size, docs = [], 0, 0

    def joined():
        column = lambda name: pa.concat_arrays([x.column(name) for x in held])
        lengths = np.concatenate([np.asarray(x.column("terms").value_lengths(), dtype=np.int64) for x in held])
        flat = lambda name: np.concatenate([np.asarray(x.column(name).flatten(), dtype=np.int64) for x in held])
        return column("doc"), np.asarray(column("m"), dtype=np.int64), np.repeat(np.arange(len(lengths)), lengths), flat("terms"), flat("times")

    for rows in batches:
        held.append(rows)
        size, docs = size + len(rows.column("terms").flatten()), docs + rows.num_rows
        if size > SHARD_POSTINGS or docs > SHARD_DOCS:
            yield joined()
            held, size, docs = [], 0, 0
    if docs:
        yield joined()


def search(
    docs: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
    query_id_col: str = "item_id", query_text_col: str = "text",
) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every query.

    Returns the query id, rank (from 1), the document id and score; ties go to
    the smaller document id, null ids last.  Null texts have no terms.  Rows of
    ``queries`` with the same id are one query with the terms of all of them,
    and rows of ``docs`` with the same id count as documents of their own.

    A term weighs w = floor(1000 ln((2N + 2) / (2 df + 1))), where N documents
    have terms and df hold this one.  With tf occurrences in a document of n
    terms, where all documents have L, it adds w * (10^9 tf div (1000 tf +
    20 m)) to the score, and m = 50 + 50 n N div L.

    Queries are answered in blocks of bounded size, each in one pass over the
    documents.
    """
    asked = queries.select(F.col(query_id_col).cast("bigint").alias("query"), F.coalesce(query_text_col, F.lit("")).alias("text"))
    characters = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + characters // BLOCK_CHARS
    narrow = docs.select(F.col(id_col).cast("bigint").alias("doc"), F.col(text_col).alias("text"))
    found = None
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).toArrow()
        ranked = _search_block(narrow, part, k)
        found = ranked if found is None else found.unionByName(ranked)
    return found.select(F.col("query").alias(query_id_col), "rank", F.col("doc").alias(id_col), "score")


def _search_block(docs: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    words, n = terms(queries["text"].combine_chunks())
    coded = words.dictionary_encode()
    vocabulary, owner = coded.dictionary, np.repeat(np.arange(len(n)), n)
    held: dict[int | None, set[int]] = {}
    for q, term in zip(np.array(queries["query"].to_pylist(), dtype=object)[owner], np.asarray(coded.indices), strict=True):
        held.setdefault(q, set()).add(int(term))
    names, lists = pa.array(list(held), pa.int64()), [np.array(sorted(x), np.int64) for x in held.values()]

    counted = saved(_counted(docs, vocabulary))
    documents, total = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    weights = np.zeros(max(1, len(vocabulary)), np.int64)
    df = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df")).toArrow()
    weights[np.asarray(df["term"])] = [math.floor(1000 * math.log((2 * documents + 2) / (2 * x + 1))) for x in df["df"].to_pylist()]

    def run(batches):
        bar = np.ones(len(lists), np.int64)  # what a document must reach after the shards before
        tops = [np.zeros(0, np.int64)] * len(lists)
        for doc_ids, m, doc, term, times in _shards(batches):
            impact = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * m[doc]))
            shard = Shard.of(len(m), term, doc, impact)
            for i, query in enumerate(lists):
                place, score = best(shard, query, k, int(bar[i]))
                if not len(place):
                    continue
                tops[i] = -np.sort(-np.concatenate([tops[i], score]))[:k]
                if len(tops[i]) == k:
                    bar[i] = tops[i][-1]
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(np.full(len(place), i))), doc_ids.take(pa.array(place)), pa.array(score)], ["query", "doc", "score"]
                )

    # As a decimal, because n * N passes 64 bits on very large tables.
    m = F.expr(f"50 + CAST(50 AS DECIMAL(20, 0)) * n * {documents or 0} DIV {max(1, total or 0)}")
    near = map_arrow(counted.where("size(terms) > 0").select("doc", m.cast("bigint").alias("m"), "terms", "times"), run, "query bigint, doc bigint, score bigint")
    # First within parts of each query, so that no task gets what all shards found for one.
    for keys in (["query", F.pmod(F.xxhash64("doc"), F.lit(64))], ["query"]):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("score").desc(), F.col("doc").asc_nulls_last()))
        near = near.withColumn("rank", rank).where(F.col("rank") <= k)
    return near
