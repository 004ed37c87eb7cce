"""Mixing sources to target weights.

Every source gets a number of words by its weight.  Whole passes over a source
are taken as they are; the rest of its target is filled by the documents whose
id hash lies below a threshold.  The threshold comes from histograms: sum words
by source and hash bucket, find the bucket in which the target falls, and look
closer at the documents of that bucket only.  Nothing is sorted by document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from silverline.llm.frames import WORD, saved

#: Bits of the hash that each histogram resolves, and how many follow each other.
BITS, LEVELS = 12, 3


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each source, from ``sizes`` (source, source_size).

    Sources in code point order, null last, get ``weights`` in turn and split
    ``share`` times all words by them.  No source gives more than ``most``
    times its words; what is over goes to the others by weight.  The windows
    run over one row per source.
    """
    everything = Window.partitionBy()
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighed = sizes.withColumn("place", place).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("place") - 1) % len(weights) + 1)
    )
    # Sources reach their limit in the order of limit / weight as the level of words per weight rises.
    limited = weighed.withColumn("limit", most * F.col("source_size")).withColumn("full_at", F.col("limit") / F.col("weight"))
    rising = Window.orderBy("full_at", "place")
    left = share * F.sum("source_size").over(everything) - F.coalesce(
        F.sum("limit").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    level = left / F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    stops = limited.withColumn("level", level)
    below = F.when(F.col("level") < F.col("full_at"), F.struct("full_at", "place", "level"))
    return stops.withColumn("at", F.min(below).over(everything)["level"]).select(
        "source", "source_size", F.coalesce(F.least("limit", F.col("weight") * F.col("at")), "limit").alias("target")
    )


def mix(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """How often each document goes into the mix.

    Returns id, source, size (words), source_size, target and copies.  A rerun
    takes the same documents, and a larger target takes a superset.  Texts
    that are null or blank have size 0; a document is taken whole or not at
    all, so a source misses its target by half a document at most.
    """
    shift = BITS * LEVELS
    sized = saved(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col), 64 - shift).alias("hash"),
        )
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = saved(
        source_targets(totals, weights, share, most).withColumn("passes", passes)
        .withColumn("left", F.col("target") - F.col("passes") * F.col("source_size"))
    )
    edge = targets.select(F.col("source").alias("edge_source"), F.lit(0).cast("bigint").alias("edge"), "left")
    for _ in range(LEVELS):
        wide = shift
        shift -= BITS
        counted = sized.groupBy("source", F.shiftright("hash", shift).alias("bucket")).agg(F.sum("size").alias("words"))
        if wide < BITS * LEVELS:  # the documents of the boundary bucket only
            inside = sized.join(edge, F.col("source").eqNullSafe(F.col("edge_source")) & (F.shiftright("hash", wide) == F.col("edge")))
            counted = inside.groupBy("source", "left", F.shiftright("hash", shift).alias("bucket")).agg(F.sum("size").alias("words"))
        else:
            counted = counted.join(edge, F.col("source").eqNullSafe(F.col("edge_source"))).select("source", "left", "bucket", "words")
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        edge = saved(
            counted.withColumn("upto", upto).where((F.col("upto") > F.col("left")) & (F.col("upto") - F.col("words") <= F.col("left")))
            .select(F.col("source").alias("edge_source"), F.col("bucket").alias("edge"), (F.col("left") - F.col("upto") + F.col("words")).alias("left"), "words")
        )
    # The last bucket holds one document: take it if that comes nearer to the target.
    below = F.col("edge") + F.when(F.col("left") * 2 > F.col("words"), 1).otherwise(0)
    cut = saved(
        targets.drop("left").join(edge, F.col("source").eqNullSafe(F.col("edge_source")), "left")
        .select(F.col("source").alias("of"), "source_size", "target", "passes", F.coalesce(below, F.lit(0)).alias("below"))
    )
    copies = F.col("passes") + F.when(F.col("hash") < F.col("below"), 1).otherwise(0)
    return sized.join(cut, F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", copies.cast("int").alias("copies")
    )


def mixed(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", **options) -> DataFrame:
    """The documents of the mix, each repeated as often as it is taken, with the columns of ``docs``."""
    # The number of copies follows from id and source, also where ids are null or repeated.
    taken = mix(docs, id_col=id_col, source_col=source_col, **options).where("copies > 0")
    taken = saved(taken.select(F.col(id_col).alias("taken_id"), F.col(source_col).alias("taken_source"), "copies").distinct())
    joined = docs.join(taken, F.col(id_col).eqNullSafe(F.col("taken_id")) & F.col(source_col).eqNullSafe(F.col("taken_source")))
    return joined.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*[docs[c] for c in docs.columns])
