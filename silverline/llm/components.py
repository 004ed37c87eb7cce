"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.llm.frames import saved


def components(links: DataFrame) -> DataFrame:
    """The component, named by its smallest node, of every node of ``links`` (a, b): columns node and component.

    Alternates two steps until no link changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones.  A chain of n
    nodes takes about log(n) rounds, and no node's neighbours are gathered.
    """
    links = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        ends = F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
        both = links.select(ends)
        smallest = saved(both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")))
        large = saved(links.toDF("b", "a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        smallest = saved(large.groupBy("a").agg(F.min("b").alias("low")))
        passed = large.join(smallest, "a").where("b != low").select("b", "low").toDF("a", "b")
        links = saved(passed.unionByName(smallest.toDF("a", "b")).distinct())
        # Spark removes the shuffle files of earlier steps only once its driver has collected what refers to them.
        del both, smallest, large, passed
        links.sparkSession.sparkContext._jvm.System.gc()
    roots = links.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return links.toDF("node", "component").unionByName(roots)
