"""Mixing sources to target weights by balanced sampling.

A source that is to give r times its words takes every document floor(r)
times, and once more with probability r - floor(r).  The cube method settles
these extra copies: it moves the probabilities of a few documents at a time
in a direction that changes neither the expected number of documents nor of
words, until all but two are 0 or 1.  Blocks of a source are settled apart,
what they leave over is settled together, and the last few are rounded so
that the words come nearest to the target.
"""

from __future__ import annotations

import math
import zlib
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarmetrics.operators.reports import global_row_number
from cellarmetrics.session import checkpoint_dir

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
BLOCK = 2000
PLACES = 64


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Targets for rows (source, source_size), which share the sum of all sizes.

    Sources weigh ``weights`` in turn, by code point with null last.  No target
    exceeds ``most`` times the source; what is cut off is shared again by weight.
    """
    ranked = global_row_number(sizes, [F.col("source").asc_nulls_last()])
    weighted = ranked.select("source", "source_size", F.get(
        F.array(*map(F.lit, weights)), ((F.col("rank_no") - 1) % len(weights)).cast("int")).alias("weight")).checkpoint()
    limit = most * F.col("source_size")
    level, full = 0.0, -1
    while True:
        over = F.col("weight") * level > limit
        row = weighted.agg(F.sum("source_size").alias("total"), F.sum(F.when(over, limit)).alias("cut"),
                           F.sum(F.when(~over, F.col("weight"))).alias("free"),
                           F.count(F.when(over, 1)).alias("full")).first()
        if row.full == full or not row.free:
            break
        full, level = row.full, (row.total - (row.cut or 0)) / row.free
    return weighted.select("source", "source_size", F.least(
        limit.cast("double"), F.col("weight") * level).alias("target"))


def flight(sizes: np.ndarray, chances: np.ndarray, seed: int) -> np.ndarray:
    """Move chances to 0 or 1, keeping their sum and the expected size, until two at most are open."""
    chances, draw = chances.copy(), np.random.default_rng(seed).random
    waiting = iter(range(len(chances)))
    active = [k for _, k in zip(range(3), waiting)]
    while len(active) > 1:
        size = [float(sizes[k]) for k in active]
        if len(active) == 3 and len(set(size)) > 1:
            direction = [size[1] - size[2], size[2] - size[0], size[0] - size[1]]
        elif size[0] == size[1]:
            direction = [1.0, -1.0, 0.0][:len(active)]
        else:
            break
        up = down = math.inf
        for k, d in zip(active, direction):
            if d:
                to_one, to_zero = (1 - chances[k]) / abs(d), chances[k] / abs(d)
                up, down = min(up, to_one if d > 0 else to_zero), min(down, to_zero if d > 0 else to_one)
        move = up if draw() * (up + down) < down else -down
        for k, d in zip(active, direction):
            moved = chances[k] + move * d
            chances[k] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        active = [k for k in active if 0 < chances[k] < 1]
        while len(active) < 3 and (new := next(waiting, None)) is not None:
            active.append(new)
    return chances


def land(sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Round the few open chances so that the size comes nearest to what was expected."""
    open_ = np.flatnonzero((chances > 0) & (chances < 1))
    best = min(product((0.0, 1.0), repeat=len(open_)),
               key=lambda taken: abs(float(np.dot(np.array(taken) - chances[open_], sizes[open_]))))
    result = chances.copy()
    result[open_] = best
    return result


def _settle(last: bool):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        # Large documents go first, so that what stays open to the end is small.
        block = block.sort_values(["size", "id"], ascending=[False, True], ignore_index=True)
        sizes, chances = (block["size"] * block.rows).to_numpy(float), block.chance.to_numpy()
        chances = flight(sizes, chances, zlib.crc32(block.id.to_numpy().astype(str).astype("S").tobytes()))
        return block.assign(chance=land(sizes, chances) if last else chances)
    return run


def mix(documents: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
        weights: tuple[float, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """How often the mix takes each document: rows (id, source, size, rows,
    source_size, target, copies).

    Rows alike in key, source and size are one unit of ``rows`` rows, decided
    together.  Null and empty texts have size 0; null sources are one source.
    """
    checkpoint_dir(documents.sparkSession)
    units = (documents.select(F.col(key).alias("id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
             .groupBy("id", "source", "size").agg(F.count(F.lit(1)).alias("rows")).checkpoint())
    sizes = units.groupBy("source").agg(F.sum(F.col("size") * F.col("rows")).alias("source_size"),
                                        F.count(F.lit(1)).alias("units"))
    targets = source_targets(sizes.drop("units"), weights, most).join(
        sizes.select(F.col("source").alias("same"), "units"), F.col("source").eqNullSafe(F.col("same"))).drop("same")
    ratio = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(1.0))
    # One source can hold a third of all units, so each target is met in several places.
    spread = targets.withColumnRenamed("source", "same").withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(PLACES - 1))))
    state = (units.withColumn("at", F.pmod(F.xxhash64("id"), F.lit(PLACES)).cast("int"))
             .join(spread, F.col("source").eqNullSafe(F.col("same")) & (F.col("at") == F.col("place")))
             .drop("same", "at", "place")
             .withColumn("copies", F.least(F.floor(ratio + 1e-12), F.lit(most)).cast("long"))
             .withColumn("chance", F.greatest(F.lit(0.0), ratio - F.col("copies"))))
    open_ = (F.col("chance") > 0) & (F.col("chance") < 1)
    most_units = sizes.agg(F.max("units")).first()[0] or 0
    while True:
        last = most_units <= BLOCK
        block = F.pmod(F.xxhash64("id", "size"), F.greatest(F.lit(1), F.ceil(F.col("units") / BLOCK))) if not last else F.lit(0)
        settled = (state.where(open_).withColumn("block", block).groupBy("source", "block")
                   .applyInPandas(_settle(last), state.withColumn("block", F.lit(0).cast("long")).schema).drop("block")
                   .withColumn("units", F.ceil(F.col("units") / BLOCK) * 3))
        state = state.where(~open_).unionByName(settled).checkpoint()
        if last:
            break
        most_units = math.ceil(most_units / BLOCK) * 3
    return state.select("id", "source", "size", "rows", "source_size", "target",
                        (F.col("copies") + F.col("chance").cast("long")).alias("copies"))


def take(documents: DataFrame, mixed: DataFrame, key: str = "doc_id", source: str = "source",
         text: str = "text") -> DataFrame:
    """The documents, each repeated as often as the mix takes it."""
    chosen = mixed.where(F.col("copies") > 0).select(
        F.col("id").alias("__id"), F.col("source").alias("__source"), F.col("size").alias("__size"),
        F.col("copies").alias("__copies"))
    sized = documents.withColumn("__words", word_count(F.col(text)))
    joined = sized.join(chosen, sized[key].eqNullSafe(chosen["__id"]) & sized[source].eqNullSafe(chosen["__source"])
                        & (sized["__words"] == chosen["__size"]))
    return joined.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int")))).select(
        *documents.columns)
