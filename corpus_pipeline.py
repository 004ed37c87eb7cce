"""From raw documents to training sequences.

Each stage takes the session, the documents that the stage before it kept, and
the folder of corpus tables.  Its result is written as Parquet and read again
as the next stage's documents.  The last stage returns packed token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm import exact_dedup, language, mixing, near_dedup, packing
from silverline.llm.frames import one_row_of_each, read_table
from silverline.session import scratch_dir


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents in which a language is found."""
    return language.identified(docs, language.learn(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each text."""
    decided = exact_dedup.DigestIndex(spark, scratch_dir(spark, "digests")).add(docs)
    return one_row_of_each(docs, decided.where("kept").select("doc_id", "text_sha256"), "doc_id", exact_dedup.text_digest(F.col("text")))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_dedup.one_of_each(docs).select(*docs.columns)


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights; a document taken twice appears twice."""
    return mixing.mixed(docs)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of the documents into sequences."""
    return packing.pack(docs)


STAGES = [
    ("known_language", known_language),
    ("distinct_texts", distinct_texts),
    ("one_of_near_duplicates", one_of_near_duplicates),
    ("weighted_sources", weighted_sources),
    ("training_sequences", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns what the last one wrote, with a checksum for the token ids."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
