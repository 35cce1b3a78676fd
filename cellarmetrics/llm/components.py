"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_FILE = 100_000


def compact(table: DataFrame, rows: int) -> DataFrame:
    """The table in as many parts as this many rows fill, but at least as many as tasks run at once.

    A small table would otherwise be stored in as many files as a shuffle has
    partitions.  On local disks, Hadoop starts two processes for each of them.
    """
    return table.coalesce(max(table.sparkSession.sparkContext.defaultParallelism, rows // ROWS_PER_FILE))


def release_shuffles(spark: SparkSession) -> None:
    """Let executors delete the shuffle files of finished rounds.

    Spark deletes them once its driver has collected the tables they belonged
    to, which in a loop of many small jobs may not happen before disks fill.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def components(links: DataFrame) -> DataFrame:
    """Rows (id, class_id) for every node of the links (a, b); a class is named by its smallest node.

    Every round ties the larger neighbours of each node, then the others, to
    the smallest node in reach, until only stars are left.  Nodes with many
    links are never gathered: minima are combined before the shuffle.  The
    links and each round are written to the checkpoint folder: a round reads
    its edges many times, and would plan and broadcast all that leads to them as often.
    """
    edges = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    size = edges.count()
    edges = compact(edges, size)
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = larger.where("a <> b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("low"))
        smaller = edges.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = smaller.unionByName(least.select("a", F.col("low").alias("b"))).where("a <> b").distinct()
        edges = compact(edges, size).checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        release_shuffles(links.sparkSession)
    return edges.select(F.col("a").alias("id"), F.col("b").alias("class_id")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("class_id")).distinct())
