"""Near-duplicate documents by word shingles.

Each text is reduced to a ProbMinHash sketch of its distinct shingles, and one
that repeats shingles also to a sketch that weighs them by their number.  Texts
that agree in a whole band of any sketch become candidates.  Candidates are compared exactly: they are near
duplicates if their distinct shingles have a Jaccard similarity of at least the
threshold.  Documents joined by such links form a class.

Large groups are never expanded into pairs.  Every member is first compared
with one hub of its group.  After that only pairs from different classes are
left.  They meet in their rarest shingles (prefix filtering): if the shingles
of a text are put in one order for all texts, near duplicates share one so far
ahead that enough others can follow.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from silverline.llm.components import components
from silverline.llm.frames import map_arrow, one_row_of_each, saved
from silverline.llm.shingles import in_both, shingles, sketch
from silverline.llm.words import STEP, mixed, slices

#: Registers per band and bands: two texts with similarity 0.8 share a band with probability 0.9999.
ROWS, BANDS = 6, 30


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """doc, id, whole (a hash of all words) and bands of every text; texts that repeat shingles have twice as many."""

    def banded(registers: np.ndarray) -> np.ndarray:
        registers = mixed(registers).reshape(-1, ROWS)
        bands = np.tile(np.arange(BANDS, dtype=np.uint64), len(registers) // BANDS)
        for i in range(ROWS):
            bands = bands * STEP + registers[:, i]
        return mixed(bands).view(np.int64).reshape(-1, BANDS)

    def run(batches):
        for rows in slices(batches):
            found = shingles(rows.column("text"), size)
            plain = replace(found, weight=np.ones(len(found.weight)))
            # Without repeated shingles all weights are 1, and both sketches are the same.
            again = np.bincount(found.text, found.weight > 1, rows.num_rows) > 0
            some = again[found.text]
            weighted = replace(found, text=(np.cumsum(again) - 1)[found.text[some]], value=found.value[some], weight=found.weight[some])
            bands = np.concatenate([banded(sketch(plain, rows.num_rows, ROWS * BANDS)), banded(sketch(weighted, int(again.sum()), ROWS * BANDS))])
            order = np.argsort(np.concatenate([np.arange(rows.num_rows), np.flatnonzero(again)]), kind="stable")
            offsets = pa.array(np.concatenate([[0], np.cumsum(BANDS * (1 + again))]), pa.int32())
            values = pa.array(bands[order].ravel())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc"), rows.column("id"), pa.array(found.whole.view(np.int64)), pa.ListArray.from_arrays(offsets, values)],
                ["doc", "id", "whole", "bands"],
            )

    return map_arrow(docs, run, "doc bigint, id bigint, whole bigint, bands array<bigint>")


def _overlap(texts: DataFrame, size: int) -> DataFrame:
    """For every text: n, its distinct shingles, and own, those that no other text of ``texts`` holds."""

    def run(batches):
        for rows in slices(batches):
            found = shingles(rows.column("text"), size)
            yield pa.RecordBatch.from_arrays([rows.column("id").take(pa.array(found.text)), pa.array(found.value.view(np.int64))], ["id", "shingle"])

    each = map_arrow(texts, run, "id bigint, shingle bigint")
    held = each.groupBy("shingle").agg(F.min("id").alias("id"), F.count("*").alias("times")).where("times = 1")
    own = held.groupBy("id").agg(F.count("*").alias("own"))

    def count(batches):
        for rows in slices(batches):
            n = np.bincount(shingles(rows.column("text"), size).text, minlength=rows.num_rows)
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(n)], ["id", "n"])

    return map_arrow(texts, count, "id bigint, n bigint").join(own, "id", "left").select("id", "n", F.coalesce("own", F.lit(0)).alias("own"))


def _compared(pairs: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """The pairs (a, b) with shared, the number of distinct shingles that both texts hold."""
    first = texts.select(F.col("id").alias("a"), F.col("text").alias("text"))
    second = texts.select(F.col("id").alias("b"), F.col("text").alias("other"))

    def run(batches):
        for rows in slices(batches):
            shared = in_both(shingles(rows.column("text"), size), shingles(rows.column("other"), size), rows.num_rows)
            yield pa.RecordBatch.from_arrays([rows.column("a"), rows.column("b"), pa.array(shared)], ["a", "b", "shared"])

    return map_arrow(pairs.join(first, "a").join(second, "b").select("a", "b", "text", "other"), run, "a bigint, b bigint, shared bigint")


def near_duplicates(
    docs: DataFrame, threshold: float = 0.8, size: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The class of near duplicates of every document: id, class_id (the smallest id in it) and class_size.

    Case and white space make no difference.  Texts of fewer than ``size``
    words match only if all their words do, and all texts without words, null
    ones included, form one class.  Rows with the same id count as one document
    each.  A class in which all ids are null gets a negative class_id, made from its texts.
    """
    members = _members(docs, threshold, size, id_col, text_col)
    named = F.coalesce(F.min("doc"), F.col("class").bitwiseOR(F.lit(-(1 << 63)))).alias("class_id")
    classes = saved(members.groupBy("class").agg(named, F.count("*").alias("class_size")))
    return members.join(classes, "class").select(F.col("doc").alias(id_col), "class_id", "class_size")


def _members(docs: DataFrame, threshold: float, size: int, id_col: str, text_col: str) -> DataFrame:
    """doc (the id), id (a hash of the text) and class of every row."""
    named = docs.select(F.col(id_col).cast("bigint").alias("doc"), _text_hash(text_col).alias("id"), F.col(text_col).alias("text"))
    sketches = saved(_sketches(named, size))
    first = F.min(F.struct(F.col("doc").isNull().alias("unnamed"), "doc", "id", "bands")).alias("first")
    distinct = saved(sketches.groupBy("whole").agg(first).select("whole", "first.*"))
    links = saved(_links(distinct, named, threshold, size))
    joined = saved(components(links))
    classes = saved(
        distinct.join(joined, distinct["id"] == joined["node"], "left").select("whole", F.coalesce("component", "id").alias("class"))
    )
    return saved(sketches.select("doc", "id", "whole").join(classes, "whole").select("doc", "id", "class"))


def _text_hash(text_col: str) -> Column:
    return F.xxhash64(F.coalesce(text_col, F.lit("")))


def _links(distinct: DataFrame, docs: DataFrame, threshold: float, size: int) -> DataFrame:
    """Enough links between different texts to hold every class together, most of them to the smallest text of a class."""
    keys = distinct.select("id", F.explode(F.array_distinct("bands")).alias("key"))
    shared = saved(keys.groupBy("key").agg(F.count("*").alias("times")).where("times > 1").select("key"))
    together = saved(keys.join(shared, "key"))
    # The id of a document spreads the copies of a frequent text over the tasks of the join.
    spread = F.coalesce("doc", F.lit(0)).alias("spread")
    wanted = saved(distinct.join(together, "id", "left_semi").select("id", spread))
    texts = saved(docs.select("id", "text", spread).join(wanted, ["id", "spread"], "left_semi").select("id", "text").dropDuplicates(["id"]))
    possible = saved(_overlap(texts, size).where(F.col("n") - F.col("own") >= threshold * F.col("n")))
    members = saved(together.join(possible, "id"))

    # Each member of a group is compared with its hub, the member that differs least from the others.
    hubs = saved(members.groupBy("key").agg(F.min(F.struct("own", "id", "n")).alias("hub")).select("key", F.col("hub.id").alias("b"), F.col("hub.n").alias("n_b")))
    grouped = saved(members.join(hubs, "key").select("key", F.col("id").alias("a"), "b", "n", "n_b", "own"))
    pairs = saved(grouped.where("a != b").select("a", "b", "n", "n_b").distinct())
    compared = saved(_compared(pairs.select("a", "b"), texts, size))
    near = F.col("shared") >= threshold * (F.col("n") + F.col("n_b") - F.col("shared"))
    links = saved(compared.join(pairs, ["a", "b"]).where(near).select("a", "b"))

    # Members of one group that are still in different classes.
    joined = saved(components(links))
    labelled = saved(grouped.select("key", F.col("a").alias("id"), "n").join(joined, F.col("id") == F.col("node"), "left").select("key", "id", "n", F.coalesce("component", "id").alias("label")))
    torn = labelled.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high").select("key")
    apart = saved(labelled.join(torn, "key", "left_semi").select("id", "n", "label").distinct())
    left = saved(_possible(apart, texts, threshold, size))
    more = _compared(left.select("a", "b"), texts, size).join(left, ["a", "b"])
    known = joined.where("node != component").toDF("a", "b")
    return known.unionByName(more.where(F.col("shared") >= threshold * (F.col("n") - F.col("shared"))).select("a", "b"))


def _possible(apart: DataFrame, texts: DataFrame, threshold: float, size: int) -> DataFrame:
    """Pairs (a, b) of texts with different labels that can reach ``threshold``, and n, the shingles of both.

    ``apart`` has id, n and label.  Shingles that texts of different labels
    hold are put in order, rare ones first.  From the first one that two texts
    share on, each must hold as many as they need in common.  The smaller text
    of a pair needs more of its own, which leaves it few shingles to meet at.
    """

    def run(batches):
        for rows in slices(batches):
            found = shingles(rows.column("text"), size)
            columns = [rows.column(c).take(pa.array(found.text)) for c in ("id", "n", "label")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found.value.view(np.int64))], ["id", "n", "label", "shingle"])

    held = map_arrow(texts.join(apart, "id").select("id", "n", "label", "text"), run, "id bigint, n bigint, label bigint, shingle bigint")
    seen = held.groupBy("shingle").agg(F.count("*").alias("times"), F.min("label").alias("low"), F.max("label").alias("high"))
    from_here = F.row_number().over(Window.partitionBy("id").orderBy(F.col("times").desc(), "shingle"))
    shared = held.join(seen.where("low != high").select("shingle", "times"), "shingle").withColumn("rest", from_here)
    ahead = saved(shared.where(F.col("rest") >= threshold * F.col("n") - 1e-6).drop("times"))

    # Texts of the most frequent label at a shingle meet only those of others.
    counts = ahead.groupBy("shingle", "label").agg(F.count("*").alias("times"))
    main = counts.groupBy("shingle").agg(F.max_by("label", "times").alias("main"), F.count("*").alias("labels")).where("labels > 1").drop("labels")
    meeting = saved(ahead.join(main, "shingle"))
    enough = lambda rest, n: (1 + threshold) * rest >= threshold * n - 1e-6
    small = meeting.where(enough(F.col("rest"), 2 * F.col("n"))).withColumn("side", (F.col("label") == F.col("main")).cast("int"))
    large = meeting.withColumn("side", F.explode(F.when(F.col("label") == F.col("main"), F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1)))))
    fits = (F.col("x.label") != F.col("y.label")) & (F.col("x.n") <= F.col("y.n")) & enough(F.least("x.rest", "y.rest"), F.expr("x.n + y.n"))
    return small.alias("x").join(large.alias("y"), ["shingle", "side"]).where(fits).select(
        F.greatest("x.id", "y.id").alias("a"), F.least("x.id", "y.id").alias("b"), F.expr("x.n + y.n").alias("n")
    ).distinct()


def one_of_each(docs: DataFrame, threshold: float = 0.8, size: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each class of near duplicates, the one with the smallest id; null ids come last."""
    first = F.min(F.struct(F.col("doc").isNull().alias("unnamed"), "doc", "id")).alias("first")
    chosen = _members(docs, threshold, size, id_col, text_col).groupBy("class").agg(first).select("first.doc", "first.id")
    return one_row_of_each(docs, chosen, id_col, _text_hash(text_col))
