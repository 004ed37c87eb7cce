"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest.  New documents are
reduced to one row per digest and merged with it bucket by bucket, so the index
is never shuffled, however large it has grown.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silverline.llm.frames import SPACE, saved
from silverline.session import folder_names, join_path

#: Buckets of an index at least, and digests of its first batch in each of more; a digest takes about 100 bytes.
LEAST_BUCKETS, BUCKET_DIGESTS = 32, 1_000_000


def text_digest(text: Column) -> Column:
    """SHA-256 of a text in UTF-8, each run of white space counting as one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " "), 256)


def _digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id, digest and a number of its own for every row."""
    digests = docs.select(F.col(id_col).cast("bigint").alias("id"), text_digest(F.col(text_col)).alias("digest"))
    return saved(digests.withColumn("row", F.monotonically_increasing_id()))


class DigestIndex:
    """The digests seen so far and the id of the document kept for each.

    ``path`` is a folder on shared storage.  The first batch decides how many
    buckets the index gets, so that each holds at most ``BUCKET_DIGESTS`` of it;
    the number is part of the folder's name and found again when the index is
    opened.  Give ``buckets`` if later batches are much larger than the first.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark, self.path, self.table = spark, path, f"digest_index_{hashlib.md5(path.encode()).hexdigest()}"
        made = folder_names(spark, path)
        self.buckets = int(made[0].partition("=")[2]) if made else buckets
        if self.buckets:
            self._open()

    def _open(self) -> None:
        location = join_path(self.path, f"buckets={self.buckets}").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest STRING, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"
        )

    def entries(self) -> DataFrame:
        """digest and keep_id of every text in the index; it has none before the first batch."""
        return self.spark.table(self.table)

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Index the texts of ``docs`` and tell for every row whether it stays.

        Returns id, keep_id, group_size (rows of this batch with that text),
        kept and text_sha256, one row per row of ``docs``.  Of equal texts the
        smallest id stays, unless an earlier batch holds the text; null ids
        come last, and of rows that repeat id and text one stays.  Adding a
        batch again gives the same answer, so a failed job can be rerun.
        An empty batch gives no rows; other columns are ignored.
        """
        return self._decide(_digests(docs, id_col, text_col)).withColumnRenamed("id", id_col)

    def add_in_order(self, docs: DataFrame, batches: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Add ``docs`` in several batches by rising id, as if they had arrived one after the other.

        Returns the same columns as ``add``, with group_size counted over all
        of ``docs``.  Later batches are decided by what the index holds of the
        earlier ones.  Rows with null ids come in the last batch.
        """
        rows = _digests(docs, id_col, text_col)
        low, high = rows.agg(F.min("id"), F.max("id")).first()
        width = F.lit(((high or 0) - (low or 0)) // batches + 1)
        batch = F.coalesce(F.floor((F.col("id") - F.lit(low or 0)) / width), F.lit(batches - 1))
        decided = [self._decide(rows.where(batch == i)).drop("group_size") for i in range(batches)]
        sizes = saved(rows.groupBy(F.col("digest").alias("text_sha256")).agg(F.count("*").alias("group_size")))
        together = saved(reduce(DataFrame.unionByName, decided))
        return together.join(sizes, "text_sha256").select(F.col("id").alias(id_col), "keep_id", "group_size", "kept", "text_sha256")

    def _decide(self, rows: DataFrame) -> DataFrame:
        first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row"))
        groups = saved(
            rows.groupBy("digest").agg(first.alias("first"), F.count("*").alias("group_size"))
            .select("digest", "first.id", "first.row", "group_size")
        )
        if not self.buckets:
            self.buckets = max(LEAST_BUCKETS, 1 << (groups.count() // BUCKET_DIGESTS).bit_length())
            self._open()
        known = self.entries().hint("merge")
        fresh = saved(groups.join(known, "digest", "left_anti").withColumn("keep_id", F.col("id")))
        seen = groups.join(known, "digest").withColumn("row", F.when(F.col("id") == F.col("keep_id"), F.col("row")))
        columns = ["digest", "keep_id", F.col("row").alias("keep_row"), "group_size"]
        decided = saved(fresh.select(*columns).unionByName(seen.select(*columns)))
        fresh.select("digest", "keep_id").repartition(self.buckets, "digest").write.insertInto(self.table)
        return rows.join(decided, "digest").select(
            "id",
            "keep_id",
            "group_size",
            F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False)).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
