"""Audit views: source and target counts, and the stored layout of the silver table."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, SparkRuntimeException as SparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from silverline.operators.cleaning import ALLOWED_EVENT_TYPES, basic_clean, oversized_sessions, session_key
from silverline.session import checkpoint_root
from silverline.sources.tables import CommittedTable

#: Rows of a file that are put in order together, and rows that one task of the layout report gets, about.
PIECE_ROWS, TASK_ROWS = 50_000, 300_000

COUNTS_SCHEMA = StructType([StructField("source_rows", LongType()), StructField("target_rows", LongType())])


def count_reconciliation(spark: SparkSession, source: DataFrame, target: CommittedTable | None) -> DataFrame:
    """One row: the source's row count and the target's (NULL when it is missing or its files cannot be read).

    The counts are shown side by side, not compared.
    """
    source_rows = source.count()
    try:
        target_rows = target.read().count() if target is not None and target.exists() else None
    except (AnalysisException, SparkException, Py4JJavaError):
        target_rows = None
    return spark.createDataFrame([(source_rows, target_rows)], COUNTS_SCHEMA)


def table_columns(spark: SparkSession, tables: dict[str, CommittedTable]) -> DataFrame:
    """One row per table and column: its declared type, and the rows of the table."""
    rows = [(name, f.name, f.dataType.simpleString(), table.count()) for name, table in tables.items() for f in table.read().schema]
    return spark.createDataFrame(rows, "table_name string, column_name string, column_type string, row_count bigint")


def sorted_layout_report(table: CommittedTable) -> DataFrame:
    """Per ``event_date``: row count, first and last time, and whether storage order is sorted.

    Stored order is file name order, then row position within a file.  A date
    is sorted when no row is smaller in (event_time, product_id) than the row
    before it: checked within pieces of ``PIECE_ROWS`` rows of a file, so that
    memory depends neither on the size of files nor on that of the table, and
    across consecutive pieces of the date (a window over one summary row per piece).
    """
    piece = F.floor(F.col("row_index") / PIECE_ROWS).alias("piece")
    stored = table.read(with_files=True)
    # Files are numbered by name, one row per file: their paths would be most of what is shuffled.
    names = stored.select("file").distinct()
    numbers = names.select("file", F.row_number().over(Window.orderBy("file")).alias("place"))
    rows = stored.join(F.broadcast(numbers), "file").select("event_date", "event_time", "product_id", "place", piece, "row_index")
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-table.count() // TASK_ROWS))
    key = F.struct("event_time", "product_id")
    in_piece = Window.partitionBy("place", "piece").orderBy("row_index")
    with_prev = rows.repartition(tasks, "place", "piece").withColumn("prev", F.lag(key).over(in_piece))
    per_piece = with_prev.groupBy("event_date", "place", "piece").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.min_by(key, "row_index").alias("first_key"),
        F.max_by(key, "row_index").alias("last_key"),
        F.bool_and(F.col("prev").isNull() | (F.col("prev") <= key)).alias("piece_sorted"),
    )
    across = Window.partitionBy("event_date").orderBy("place", "piece")
    chained = per_piece.withColumn("prev_last", F.lag("last_key").over(across)).withColumn(
        "joins_sorted", F.col("prev_last").isNull() | (F.col("prev_last") <= F.col("first_key"))
    )
    return chained.groupBy("event_date").agg(
        F.sum("n").cast("long").alias("row_count"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.bool_and(F.col("piece_sorted") & F.col("joins_sorted")).alias("sorted"),
    )


def daily_counts(silver: DataFrame) -> DataFrame:
    """Silver rows per event_date and event_type."""
    return silver.groupBy("event_date", "event_type").agg(F.count("*").alias("row_count"))


def category_funnel(silver: DataFrame) -> DataFrame:
    """How many sessions viewed, put into the cart and purchased, per event_date and category.

    The empty session is unknown and never counted.
    """
    stages = ("view", "cart", "purchase")
    session = F.when(F.col("user_session") != "", F.col("user_session"))
    counts = [F.countDistinct(F.when(F.lower("event_type") == s, session)).alias(f"{s}_sessions") for s in stages]
    return silver.groupBy("event_date", "top_category", "sub_category").agg(*counts)


def gap_reasons(raw: DataFrame, cap: int) -> DataFrame:
    """What became of every raw row in a full snapshot, per event_date: written, or the first reason to drop it."""
    kept = F.lower("event_type").isin(*ALLOWED_EVENT_TYPES)
    valid = basic_clean(raw.where("event_time IS NOT NULL"))
    over = oversized_sessions(valid, cap).select(F.col("session_key").alias("over_key")).withColumn("over", F.lit(True))
    checkpoint_root(raw.sparkSession)
    joined = raw.join(over.checkpoint(), session_key() == F.col("over_key"), "left")
    outcome = (
        F.when(F.col("event_time").isNull(), "null_event_time")
        .when(F.col("product_id").isNull(), "null_product_id")
        .when(~F.coalesce(kept, F.lit(False)), "unknown_event_type")
        .when(F.col("over"), "oversized_session")
        .when(F.col("product_id") < 0, "negative_product_id")
        .when(F.col("category_id") < 0, "negative_category_id")
        .when(F.col("user_id") < 0, "negative_user_id")
        .otherwise("written")
    )
    return joined.groupBy(F.to_date("event_time").alias("event_date"), outcome.alias("outcome")).agg(F.count("*").alias("row_count"))
