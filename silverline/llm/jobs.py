"""Ready-to-run jobs over a folder of corpus tables.

Each takes a ``SparkSession`` and the folder that holds ``documents``,
``labels``, ``pages``, ``embeddings`` and ``benchmark`` as Parquet, works on all rows, and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm import (
    exact_dedup, infilling, language, licences, mixing, near_dedup, neighbours, packing, quality, ranked_search, toxicity, url_rules, warc,
)
from silverline.llm.frames import fold, read_table
from silverline.session import scratch_dir

#: Host, beginning of the path, and verdict.
URL_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents stay when each distinct text is kept once, added batch by batch to a new digest index."""
    docs = read_table(spark, tables_dir, "documents")
    return exact_dedup.DigestIndex(spark, scratch_dir(spark, "digests")).add_in_order(docs)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, learned from three quarters of the labels."""
    return _scores(spark, tables_dir, quality, 4, 2)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from two thirds of the labels."""
    return _scores(spark, tables_dir, toxicity, 3, 1)


def _scores(spark: SparkSession, tables_dir: str, model, folds: int, held_out: int) -> DataFrame:
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    scorer = model.learn(labels.where(fold(F.col("doc_id"), folds) != held_out), docs)
    return model.score(docs, scorer).select(
        "doc_id", (fold(F.col("doc_id"), folds) == held_out).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives without repeated payloads, and read the records back."""
    path = scratch_dir(spark, "warc")
    warc.write_archives(read_table(spark, tables_dir, "pages"), path)
    return warc.read_archives(spark, path).select(
        F.col("record_id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"),
    )


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language and the language spans of every document, learned from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = language.learn(docs.where(fold(F.col("doc_id"), 4) != 2))
    return language.identify(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), F.col("lang").alias("lang_pred"), "score", "spans"
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = packing.pack(read_table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix of sources weighted 3, 1 and 2 in turn."""
    taken = mixing.mix(read_table(spark, tables_dir, "documents"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, found over a neighbour graph of all of them."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, F.col("vec_id") % 50 == 0).withColumn("rank", F.col("rank").cast("int"))


def licence_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document announces."""
    return licences.scan(read_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used, by the longest rule that fits its URL."""
    return url_rules.judge(read_table(spark, tables_dir, "pages"), url_rules.rules_of(spark, URL_RULES))


def infilling_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, with checksums of the output and of the text rebuilt from it."""
    moved = infilling.restore(infilling.rearrange(read_table(spark, tables_dir, "documents")))
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256"),
    )


def matching_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that best match the words of each benchmark item."""
    return ranked_search.search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
