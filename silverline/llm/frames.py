"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import silverline
from silverline.session import checkpoint_root, join_path, pin_utc

#: A run of ASCII white space, and a run of anything else.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a tables folder."""
    pin_utc(spark)
    return spark.read.parquet(join_path(tables_dir, f"{name}.parquet"))


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read from there.

    Later steps then start from stored rows, also after an executor is lost,
    and adaptive execution can split a skewed join against it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def one_row_of_each(docs: DataFrame, chosen: DataFrame, id_col: str, key: Column) -> DataFrame:
    """One row of ``docs`` for every row of ``chosen``, which holds ids, also null ones, and values of ``key``."""
    names = ["unnamed", "id", "key"]
    parts = lambda id, key: [id.isNull().alias("unnamed"), F.coalesce(id, F.lit(0)).cast("bigint").alias("id"), key.alias("key")]
    rows = docs.select(F.struct("*").alias("row"), *parts(F.col(id_col), key)).dropDuplicates(names)
    wanted = saved(chosen.select(*parts(*[F.col(c) for c in chosen.columns])))
    return rows.join(wanted, names, "left_semi").select("row.*")


def map_arrow(df: DataFrame, run: Callable, schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` with this package on the Python path of workers that share the caller's disk.

    On a cluster the package is installed or sent with ``--py-files``.
    """
    home = os.path.dirname(os.path.dirname(os.path.abspath(silverline.__file__)))
    workers = df.sparkSession.sparkContext.environment
    paths = workers.get("PYTHONPATH", "").split(os.pathsep)
    if home not in paths:
        workers["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, home]))
    return df.mapInArrow(run, schema)


def fold(ids: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(ids.cast("string").cast("binary")) % folds


def sample_per_class(
    examples: DataFrame, texts: DataFrame, label: str, per_class: int, longest: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Up to ``per_class`` labelled texts of each class, chosen by a hash of the id.

    ``examples`` holds ids and labels, ``texts`` ids and texts.  Texts are cut
    after ``longest`` characters, so the sample has a fixed bound; null and
    empty ones are left out.  A document with two labels counts for both.  A
    class with more members than that gives about one in a hundred fewer than
    ``per_class``, as members are taken in parts of that size.
    """
    usable = saved(examples.where(F.col(label).isNotNull()).join(
        texts.where(F.length(text_col) > 0).select(id_col), id_col, "left_semi"
    ).select(id_col, label).distinct())
    counts = F.broadcast(usable.groupBy(label).agg(F.count("*").alias("members")))  # one row per class
    share = F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) / (1 << 30)
    size = max(1, per_class // 100)
    part = F.floor(share * F.col("members") / size).alias("part")
    drawn = usable.join(counts, label).select(id_col, label, part).where(F.col("part") < 2 * per_class / size)
    # Only the sizes of the parts are put in order, never the members of a class.
    so_far = F.sum("members").over(Window.partitionBy(label).orderBy("part"))
    parts = drawn.groupBy(label, "part").agg(F.count("*").alias("members")).withColumn("so_far", so_far).where(F.col("so_far") <= per_class)
    chosen = saved(drawn.join(F.broadcast(parts.select(label, "part")), [label, "part"]).select(id_col, label))
    cut = F.substring(text_col, 1, longest).alias(text_col)
    return texts.select(id_col, cut).where(F.length(text_col) > 0).join(F.broadcast(chosen), id_col).select(id_col, text_col, label)
