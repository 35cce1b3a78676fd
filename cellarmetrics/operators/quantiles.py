"""Exact and approximate quantiles, grouped or global.

``exact_quantiles`` gives the linearly interpolated quantile of the sorted
values v0..v(n-1): with h = (n-1)q, v[floor h] + (h - floor h)(v[floor h + 1]
- v[floor h]).  No task ever holds a whole group, at any size:

1. Equal values are combined first (value, multiplicity); a value repeated
   by a third of all rows is one row from here on.
2. The distinct values are sorted by range partitions and stored once, so
   their number of tasks is that of every other sort.
3. The sizes of a group's partitions tell at which rank each one starts, and
   so which of them hold the wanted ranks.  Only those are ranked.

The approximate variant is Spark's ``percentile_approx`` for callers who
accept a rank error of about n / accuracy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cellarmetrics.session import checkpoint_dir

DEFAULT_ACCURACY = 10000


def exact_quantiles(df: DataFrame, value: str, probs: dict[str, float], by: Sequence[str] = ()) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group of ``by``.

    Returns one row per group that has at least one non-NULL value, with the
    group columns, ``n`` (the count of non-NULL values) and one double column
    per entry of ``probs`` (name -> probability).  NULL values are skipped, and
    so are rows with a NULL group column.  For a global quantile (no ``by``)
    the result always has exactly one row, with NULL quantiles and n = 0 for
    an empty input.
    """
    keys = list(by)
    checkpoint_dir(df.sparkSession)
    ordered = (df.select(*keys, F.col(value).cast("double").alias("v")).dropna()
               .groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("c"))
               .orderBy(*keys, "v").withColumn("part", F.spark_partition_id()).checkpoint())

    # One row per group and partition that holds some of it.
    group = Window.partitionBy(*keys)
    until = group.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = ordered.groupBy(*keys, "part").agg(F.sum("c").alias("size")).select(
        *keys, "part", "size", F.sum("size").over(group).alias("n"),
        (F.sum("size").over(until) - F.col("size")).alias("start"))

    def height(q: float) -> F.Column:
        return (F.col("n") - F.lit(1)).cast("double") * F.lit(float(q))

    ranks = F.array(*[
        F.struct(F.lit(name).alias("name"), F.lit(side).alias("side"),
                 F.least(F.floor(height(q)) + F.lit(side), F.col("n") - F.lit(1)).alias("rank"))
        for name, q in probs.items() for side in (0, 1)])
    holding = parts.withColumn("wanted", F.filter(ranks, lambda w: (
        (w["rank"] >= F.col("start")) & (w["rank"] < F.col("start") + F.col("size"))))).where(F.size("wanted") > 0)

    inside = Window.partitionBy(*keys, "part").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (ordered.join(holding, [*keys, "part"])
              .withColumn("end", F.col("start") + F.sum("c").over(inside)))
    picked = ranked.select(*keys, "n", "v", F.explode(F.filter("wanted", lambda w: (
        (w["rank"] >= F.col("end") - F.col("c")) & (w["rank"] < F.col("end"))))).alias("w"))
    found = picked.groupBy(*keys).agg(F.max("n").alias("n"), *[
        F.max(F.when((F.col("w.name") == name) & (F.col("w.side") == side), F.col("v"))).alias(f"_{side}_{name}")
        for name in probs for side in (0, 1)])
    return found.select(*keys, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), *[
        (F.col(f"_0_{name}") + (height(q) - F.floor(height(q)).cast("double"))
         * (F.col(f"_1_{name}") - F.col(f"_0_{name}"))).alias(name) for name, q in probs.items()])


def approx_quantiles(df: DataFrame, value: str, probs: dict[str, float],
                     by: Sequence[str] = (), accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Quantiles from ``percentile_approx``: each result is a value of the
    input whose rank is within about n / accuracy of the exact rank."""
    names = list(probs)
    v = F.col(value).cast("double")
    aggs = [F.percentile_approx(v, [float(probs[k]) for k in names], accuracy).alias("_q"),
            F.count(v).cast("bigint").alias("n")]
    out = df.groupBy(*by).agg(*aggs)
    return out.select(*by, "n", *[F.col("_q")[i].alias(k) for i, k in enumerate(names)])
