"""Ranked search: the documents that match each query text best.

Terms of a query are taken one at a time, rarest first, and add to partial
scores, the accumulators, of the documents that hold them.  As soon as all
terms still to come could not lift a new document to the k-th best partial
score, a query stops creating accumulators.  Those that can still reach the
top k then receive the rest of their score exactly.

The index holds only terms of the queries.  It and every intermediate result
are stored tables, so Spark knows their sizes: it sends small ones to all
executors and shuffles large ones.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarmetrics.session import fresh_run_dir
from cellarmetrics.sources.store import replace_table

#: Letters, digits and everything beyond ASCII belong to terms; only A-Z are lower-cased.
_IN_TERMS = (ascii_letters + digits).encode()
_TERM_BYTES = bytes(byte if byte > 127 else ord(chr(byte).lower()) if byte in _IN_TERMS else 0x20 for byte in range(256))
#: The marks of wanted terms, which executors get, take this many bits whatever the queries.
MARKS = 1 << 20
FIRST_TERMS = 4  # terms of a query in the first turn; each later turn doubles their number


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order and with repeats."""
    return text.translate(_TERM_BYTES).split()


def _binary(column: pa.Array) -> pa.Array:
    return column.cast(pa.large_string()).cast(pa.large_binary())


def query_terms(queries: DataFrame, key: str, text: str) -> DataFrame:
    """Rows (query, term) without repeats.  Rows with one key are one query."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(set(terms(value.as_py() or b""))) for value in _binary(batch.column(1))]
            at = np.repeat(np.arange(len(found)), list(map(len, found)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())),
                 pa.array([term for part in found for term in part], pa.binary()).cast(pa.string())], ["query", "term"])

    rows = queries.select(F.col(key).alias("query"), F.col(text).alias("text"))
    return rows.mapInArrow(split, rows.select("query", F.lit("").alias("term")).schema).distinct()


def index(documents: DataFrame, wanted: DataFrame, key: str, text: str) -> DataFrame:
    """Rows (row, id, term, times, length): how often each document holds each wanted term.

    Every document also has a row with an empty term and its key as ``id``.
    ``length`` counts all of its terms.  A few terms that nobody wants may occur too.
    """
    marks = bytearray(MARKS // 8)
    for mark, in wanted.select((F.crc32("term") % MARKS).alias("mark")).distinct().collect():
        marks[mark >> 3] |= 1 << (mark & 7)
    marks = bytes(marks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, times, owner, lengths = [], [], [], []
            for at, value in enumerate(_binary(batch.column(2))):
                found = terms(value.as_py() or b"")
                lengths.append(len(found))
                held.append(b"")
                times.append(1)
                owner.append(at)
                for term, number in Counter(found).items():
                    mark = zlib.crc32(term) % MARKS
                    if marks[mark >> 3] >> (mark & 7) & 1:
                        held.append(term)
                        times.append(number)
                        owner.append(at)
            at = pa.array(owner, pa.int64())
            names = pa.array(held, pa.binary()).cast(pa.string())
            ids = pc.if_else(pc.equal(names, ""), batch.column(1).take(at), None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), ids, names, pa.array(times, pa.int64()), pa.array(lengths, pa.int64()).take(at)],
                ["row", "id", "term", "times", "length"])

    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(count, rows.drop("text").withColumns(
        {"term": F.lit(""), "times": F.lit(0).cast("long"), "length": F.lit(0).cast("long")}).schema)


def impact(documents: int, all_terms: int) -> Column:
    """What one unit of a term's weight adds to a document's score: more for repeats, less in long documents."""
    return F.expr(f"(1000000000 * times) div (1000 * times + 8 * (10 + (90 * length * {documents}L) div {max(all_terms, 1)}L))")


def search(documents: DataFrame, queries: DataFrame, key: str = "doc_id", text: str = "text",
           query_key: str = "item_id", query_text: str = "text", top: int = 10) -> DataFrame:
    """Rows (query key, rank, key, score): the ``top`` documents with the highest scores above 0 for each query.

    Equal scores rank by ascending document key.  Null and empty texts match
    nothing; document rows that share a key are ranked each on its own, and
    query rows that share one are a single query, and those without one are
    left out.  Other columns are ignored.
    """
    spark = documents.sparkSession
    folder = fresh_run_dir(spark, "ranked-search")
    wanted = replace_table(query_terms(queries, query_key, query_text), f"{folder}/terms")
    held = replace_table(index(documents, wanted, key, text), f"{folder}/index")
    totals = held.where("term = ''").agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    held_terms = held.where("term <> ''").select("term", "row", impact(*totals).alias("impact"))

    spread = held_terms.groupBy("term").agg(F.count(F.lit(1)).alias("documents"), F.max("impact").alias("highest"))
    weight = F.floor(1000 * F.log((2 * F.lit(totals[0]) + 2) / (2 * F.col("documents") + 1)))
    rarest_first = Window.partitionBy("query").orderBy("documents", "term")
    plan = replace_table(
        wanted.join(spread, "term").withColumn("weight", weight).where("weight > 0")
        .withColumn("place", F.row_number().over(rarest_first))
        .withColumn("bound", F.sum(F.col("weight") * F.col("highest")).over(rarest_first.rowsBetween(1, Window.unboundedFollowing)))
        .select("query", "term", "weight", "place", F.coalesce("bound", F.lit(0)).alias("still_to_come")), f"{folder}/plan")
    last_place = plan.agg(F.max("place")).first()[0] or 0

    best = Window.partitionBy("query").orderBy(F.desc("score"))
    open_queries = plan.select("query").distinct()
    accumulators = survivors = None
    done, upto = 0, FIRST_TERMS
    while done < last_place:
        turn = plan.where(F.col("place").between(done + 1, upto)).join(open_queries, "query", "left_semi")
        scores = turn.join(held_terms, "term").select("query", "row", (F.col("weight") * F.col("impact")).alias("score"))
        if accumulators is not None:
            scores = scores.unionByName(accumulators)
        scores = replace_table(scores.groupBy("query", "row").agg(F.sum("score").alias("score")), f"{folder}/scores-{upto}")
        kth = (scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
               .groupBy("query").agg(F.when(F.count(F.lit(1)) == top, F.min("score")).otherwise(0).alias("kth")))
        # The bound after the last term of this turn, or 0 for a query without more terms.
        bounds = plan.where(F.col("place") <= upto).groupBy("query").agg(F.min("still_to_come").alias("still_to_come"))
        state = replace_table(open_queries.join(kth, "query").join(bounds, "query"), f"{folder}/state-{upto}")
        alive = scores.join(state, "query").where("score + still_to_come >= kth")
        ends = F.col("still_to_come") < F.greatest("kth", F.lit(1))
        settled = alive.where(ends).select("query", "row", "score", F.lit(upto).alias("done"))
        survivors = settled if survivors is None else survivors.unionByName(settled)
        accumulators = alive.where(~ends).select("query", "row", "score")
        open_queries = state.where(~ends).select("query")
        done, upto = upto, 2 * upto
    if survivors is None:
        survivors = plan.select("query", F.lit(0).cast("long").alias("row"), F.lit(0).cast("long").alias("score"),
                                F.lit(0).alias("done"))
    survivors = replace_table(survivors, f"{folder}/survivors")
    due = survivors.join(plan, "query").where("place > done").select("query", "row", "term", "weight")
    rest = due.join(held_terms, ["term", "row"]).select("query", "row", (F.col("weight") * F.col("impact")).alias("score"))
    whole = survivors.select("query", "row", "score").unionByName(rest).groupBy("query", "row").agg(F.sum("score").alias("score"))
    ordered = Window.partitionBy("query").orderBy(F.desc("score"), "id", "row")
    return (whole.where("score > 0").join(held.where("term = ''").select("row", "id"), "row")
            .withColumn("rank", F.row_number().over(ordered)).where(F.col("rank") <= top)
            .select(F.col("query").alias(query_key), "rank", F.col("id").alias(key), "score"))
